"""Vector codes, token alignment and toxicity against brute force and held-out labels."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tessera.llm import alignment, toxicity, vector_codes
from tessera.llm.tokens import byte_characters, load_tokenizer, read_model

NAN, INF = float("nan"), float("inf")


def nearest(points, entries):
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def codes_by_hand(rows, parts, size, rounds):
    """k-means over each part, every vector compared with every entry."""
    rows = sorted(row for row in rows if row[1] and all(x is not None and math.isfinite(x) for x in row[1]))
    cut = np.split(np.floor(1024 * np.array([v for _, v in rows])).astype(np.int64), parts, axis=1)
    books = [part[:size].copy() for part in cut]
    for _ in range(rounds):
        for part, book in zip(cut, books):
            best = nearest(part, book).argmin(axis=1)
            for entry in set(best.tolist()):
                book[entry] = part[best == entry].sum(axis=0) // (best == entry).sum()
    costs = [nearest(part, book) for part, book in zip(cut, books)]
    return {key: (bytes(int(cost[n].argmin()) for cost in costs), sum(int(cost[n].min()) for cost in costs))
            for n, (key, _) in enumerate(rows)}, books


def test_vector_codes_equal_plain_k_means(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(0, 3, (7, 8))
    vectors = (centres[draw.integers(0, 7, 900)] + draw.normal(0, 0.02, (900, 8))).round(3).tolist()
    # Invented rows: repeats, ties, and vectors that are missing or not finite.
    vectors[40:60] = [vectors[40]] * 20
    vectors[5], vectors[6], vectors[7], vectors[8] = None, [NAN] * 8, [None] + [1.0] * 7, [INF] * 8
    rows = [(n, vector) for n, vector in enumerate(vectors)]
    table = spark.createDataFrame([(n, v, "a", b"old") for n, v in rows],
                                  "vec_id long, embedding array<double>, places string, code binary")
    codes, books = vector_codes.compress(table.repartition(3), parts=4, size=16, rounds=3)
    assert codes.columns == ["vec_id", "places", "code", "error"]
    want, want_books = codes_by_hand(rows, 4, 16, 3)
    assert {row.vec_id: (bytes(row.code), row.error) for row in codes.collect()} == want
    assert (books == np.array(want_books)).all()


def test_whole_balls_are_taken_without_their_points():
    draw = np.random.default_rng(1)
    centres = np.array([[0, 0], [9000, 0], [0, 9000]])
    points = np.concatenate([centre + draw.integers(-50, 50, (400, 2)) for centre in centres])
    tree, places = vector_codes.BallTree.over(points.astype(np.int32))
    assert sorted(places.tolist()) == list(range(1200))
    assert sum(len(best) for _, best, _ in tree.owned(centres)) < 12
    counts, sums = tree.totals(centres)
    assert counts.tolist() == [400] * 3
    assert (sums == [points[k * 400:k * 400 + 400].sum(axis=0) for k in range(3)]).all()


def test_vector_codes_of_odd_tables(spark):
    kinds = "vec_id long, embedding array<float>"
    none, books = vector_codes.compress(spark.createDataFrame([(1, None), (2, [NAN])], kinds), parts=1)
    assert none.count() == 0 and not books.size
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, [1.0, 2.0, 3.0])], kinds), parts=2)


# Invented texts with odd white space, other scripts and strings of special tokens.
TEXTS = [None, "", " ", "one", "  two  words ", "a\n\n b\t c \n", "It's 3,000 <|endoftext|> </s> <0x41>",
         "日本語 \U0001f600 é　x \x1c y\x85 z", "under▁line", "plain words under a line",
         "Plain words, under  a line.", "\r\n;\r {\r", "x" * 500, "plain words under a line", "\x00 nul"]


def aligned_by_hand(texts, byte_model, piece_model):
    tokenizer, pieces = load_tokenizer(byte_model), SentencePieceProcessor(model_proto=piece_model)
    byte_of = {character: byte for byte, character in byte_characters().items()}

    def ends(tokens):
        return np.cumsum([len(token) for token in tokens]).tolist()

    found, documents = {}, Counter()
    for number, text in enumerate(texts):
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        left = [bytes(byte_of[c] for c in tokenizer.id_to_token(n)) for n in a]
        right = [bytes([int(pieces.id_to_piece(n)[3:5], 16)]) if pieces.is_byte(n)
                 else pieces.id_to_piece(n).replace("▁", " ").encode() for n in b]
        if not text or not b"".join(left) == b"".join(right) == f" {text}".encode():
            found[number] = ([], [], "", [])
            continue
        left, right = ends(left), ends(right)
        groups, links, i, j = [], [], 0, 0
        for cut in sorted(set(left) & set(right)):
            k, m = left.index(cut) + 1, right.index(cut) + 1
            groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
            i, j = k, m
        for i, end in enumerate(left):
            for j, other in enumerate(right):
                if max(([0] + left)[i], ([0] + right)[j]) < min(end, other):
                    links.append((a[i], b[j]))
        documents.update(set(links))
        found[number] = (a, b, ";".join(groups), links)
    most = defaultdict(int)
    for (left, _), count in documents.items():
        most[left] = max(most[left], count)
    return {number: (len(a), len(b), groups.count("|"), groups, len(links),
                     sum(documents[link] == most[link[0]] for link in links),
                     sum(documents[link] for link in links))
            for number, (a, b, groups, links) in found.items()}


def test_alignment_equals_brute_force(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    models = [read_model(os.path.join(folder, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(n, text, "x") for n, text in enumerate(TEXTS)],
                                 "doc_id long, text string, groups string")
    weighed = alignment.weigh_links(alignment.align_texts(docs.repartition(3), *models))
    got = {row.doc_id: tuple(row)[1:] for row in weighed.collect()}
    assert got == aligned_by_hand(TEXTS, *models)
    assert alignment.weigh_links(alignment.align_texts(docs.limit(0), *models)).count() == 0


def test_messages_equal_sums_over_all_paths():
    draw = np.random.default_rng(2)
    odds, moves = draw.uniform(0.1, 5, 9), draw.uniform(0.2, 3, (2, 2))
    first = np.array([1, 0, 0, 0, 1, 1, 0, 0, 0], bool)
    weights = np.zeros((9, 2))
    for path in range(1 << 9):
        states = [path >> place & 1 for place in range(9)]
        weight = math.prod(odds[place] for place in range(9) if states[place])
        weight *= math.prod(moves[states[place - 1], states[place]] for place in range(9) if not first[place])
        weights[np.arange(9), states] += weight
    both = np.multiply(*toxicity.messages(odds, first, moves))
    assert np.allclose(both / both.sum(axis=1)[:, None], weights / weights.sum(axis=1)[:, None])


def test_toxic_words_are_found_in_new_texts(spark):
    # Invented texts: "grumble" with any ending stands for the toxic words.
    draw = np.random.default_rng(3)
    words = [f"{a}{b}{c}" for a in ("ba", "co", "di") for b in ("lo", "mu", "ne") for c in ("r", "st", "ve")]

    def text(number):
        found = draw.choice(words, 60).tolist()
        for place in draw.choice(60, 3 * (number % 3 == 0), replace=False).tolist():
            found[place] = "Grumble" + words[place % 27] + "!"
        return " ".join(found)

    rows = [(n, text(n), "old") for n in range(600)] + [(600, None, "x"), (601, "", "x"), (602, " \n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(400)] + [(601, None)],
                                   "doc_id long, toxic int")
    tagged = toxicity.tag_texts(docs, toxicity.fit_tagger(docs, labels)).collect()
    assert len(tagged) == 603 and tagged[0].__fields__ == ["doc_id", "text", "toxicity", "toxic_passages"]
    for row in tagged:
        toxic = row.doc_id % 3 == 0 and row.doc_id < 600
        assert (row.toxicity >= 0.5) == toxic
        if toxic and row.doc_id >= 400:
            spans = " ".join(row.text[p.start:p.start + p.length] for p in row.toxic_passages)
            assert spans.count("Grumble") == 3
    # One label only: everybody gets its share.
    flat = toxicity.tag_texts(docs, toxicity.fit_tagger(docs, labels.where("toxic = 0"))).collect()
    assert {round(row.toxicity, 2) for row in flat} == {0.0}
    assert toxicity.tag_texts(docs.limit(0), toxicity.fit_tagger(docs, labels.limit(0))).count() == 0
