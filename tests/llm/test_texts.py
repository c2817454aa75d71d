"""Operators on texts against brute force, on small rows with odd ones among them."""

import base64
import os
import random
import re
from collections import Counter
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, near_duplicates, packing, passages, repetition, search, token_files
from tessera.llm.tokens import SPLIT_PATTERN, load_tokenizer, read_model

# Invented texts: empty, missing, repeated, without spaces, with odd white space and other scripts.
COMMON = " ".join(f"shared{n}" for n in range(30))
TEXTS = [
    None, "", " \n\t ", "one", "It's 3,000 words; isn't it?\r\n\r\n  Yes   no", "a" * 3000,
    "日本語 \U0001f600 é \x1c\x85 <|endoftext|>", "the of and " * 200,
    COMMON + " tail one", "head two " + COMMON, COMMON + " tail one", COMMON.upper() + " TAIL ONE",
    "\n".join(f"Line {n % 7} of this text says {n % 7}." for n in range(60)),
    " ".join(f"w{n * n % 997}" for n in range(900)),
]
SCHEMA = "doc_id long, text string, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(n, text, "x") for n, text in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def model(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_model(os.path.join(folder, name))


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def test_byte_bpe_equals_merging_and_decodes(docs):
    content = model("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    merging = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    ids = docs.select("text", byte_bpe.encode(F.col("text"), content).alias("ids"),
                      byte_bpe.round_trip(F.col("text"), content).alias("both"))
    for row in ids.select("*", byte_bpe.decode(F.col("ids"), content).alias("back")).collect():
        assert tuple(row.both) == (row.ids, row.back)
        assert np.frombuffer(row.ids, "<u4").tolist() == merging.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_wavelet_matrix_answers_like_a_list():
    for size, top in [(0, 5), (1, 1), (700, 3), (5000, 60_000), (900, 100_000)]:
        ids = np.random.default_rng(size).integers(0, top, size).astype("<u4")
        file = token_files.TokenFile(token_files.build(ids, [7], [size]))
        assert (file.ids() == ids).all()
        for place in random.Random(1).sample(range(size), min(size, 40)):
            token = int(ids[place])
            places = np.flatnonzero(ids == token)
            assert file[place] == token
            assert file.count(token, 0, place) == (ids[:place] == token).sum()
            assert file.find(token, len(places) - 1) == places[-1]


def test_token_files_and_packing_keep_every_id(spark, docs, no_docs, tmp_path):
    content = model("byte_bpe_50k.json")
    tokenizer = load_tokenizer(content)
    encode = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    at = 0
    files = token_files.write(docs, str(tmp_path), content)
    for row in token_files.read(files).orderBy("id").collect():
        ids = encode(TEXTS[row.id]) + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (at, ids)
        at += len(ids)
    assert row.id == len(TEXTS) - 1

    pieces = packing.pack(docs, content, size=64).collect()
    for number, text in enumerate(TEXTS):
        own = sorted((p.start, p.ids) for p in pieces if p.doc_id == number)
        joined = np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist()
        assert joined == encode(text) + [0]
    fill = Counter()
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == fill[piece.sequence_id]
        fill[piece.sequence_id] += piece.length
    assert max(fill.values()) <= 64
    assert packing.pack(no_docs, content).count() == 0
    with pytest.raises(ValueError, match="rename"):
        packing.pack(docs.withColumnRenamed("doc_id", "start"), content, key="start")


def test_cuts_cost_as_little_as_any():
    def cheapest(ends, penalties, size):
        costs = {0: 0}
        for end, penalty in zip(ends, penalties):
            costs[end] = min(cost + size - end + start + penalty
                             for start, cost in costs.items() if 0 < end - start <= size)
        return costs[ends[-1]]

    draw = random.Random(3)
    for _ in range(200):
        ends = np.cumsum([draw.randint(1, 9) for _ in range(draw.randint(1, 40))])
        penalties = np.array([draw.randint(0, 5) for _ in ends])
        cuts = packing.best_cuts(ends, penalties, 12)
        starts = [0, *ends[cuts][:-1]]
        cost = sum(12 - end + start for start, end in zip(starts, ends[cuts])) + penalties[cuts].sum()
        assert cost == cheapest(ends.tolist(), penalties.tolist(), 12)


def test_repeats_by_suffix_array():
    draw = random.Random(5)
    for _ in range(200):
        run = [draw.randrange(draw.choice([1, 2, 4])) for _ in range(draw.randrange(30))]
        longest = [max((next((k for k in range(len(run)) if max(i, j) + k >= len(run)
                              or run[i + k] != run[j + k]), 0)
                        for j in range(len(run)) if j != i), default=0) for i in range(len(run))]
        assert repetition.repeat_lengths(np.array(run, np.int64)).tolist() == longest


def test_quality_measures(docs, no_docs):
    for row in repetition.judge_texts(docs).collect():
        found = words(row.text)
        windows = Counter(zip(found, found[1:], found[2:]))
        again = {i + k for i in range(len(found) - 2) for k in range(3)
                 if windows[tuple(found[i:i + 3])] > 1}
        lines = [line for line in (row.text or "").split("\n") if words(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(found), sum(map(len, found)), len(again), len(lines) - len(set(lines)))
    assert repetition.judge_texts(no_docs).count() == 0


def test_passages_of_smaller_keys_go(docs, no_docs):
    first = {}
    for number, text in enumerate(TEXTS):
        found = words(text)
        for i in range(len(found) - 12):
            first.setdefault(tuple(found[i:i + 13]), number)
    for row in passages.remove_repeated(docs).collect():
        found = words(TEXTS[row.doc_id])
        gone = {i + k for i in range(len(found) - 12) for k in range(13)
                if first[tuple(found[i:i + 13])] < row.doc_id}
        assert words(row.text) == [word for i, word in enumerate(found) if i not in gone]
        assert (row.n_words, row.n_removed) == (len(found), len(gone))
    assert passages.remove_repeated(no_docs).count() == 0


def test_near_duplicates_group(docs, no_docs):
    groups = {r.doc_id: r.component_id for r in
              near_duplicates.group_near_duplicates(docs).collect()}
    assert {n: root for n, root in groups.items() if n != root} == {9: 8, 10: 8, 11: 8}
    assert near_duplicates.group_near_duplicates(no_docs).count() == 0


def test_search_finds_the_text_itself(docs, no_docs):
    found = search.search(docs, docs.where("doc_id IN (0, 8, 13)"), k=3).collect()
    assert [(r.query, r.id) for r in sorted(found) if r["rank"] == 1] == [(8, 8), (13, 13)]
    assert search.search(no_docs, docs).count() == 0


def test_search_equals_plain_scoring_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 4)
    draw = random.Random(8)
    vocabulary = [f"t{n}" for n in range(60)]
    texts = [" ".join(draw.choices(vocabulary, range(60, 0, -1), k=draw.randint(1, 40))) for _ in range(300)]
    texts[7], texts[8], texts[9] = None, " ", texts[10]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(9)
    found = {(r.query, r["rank"]): (r.id, round(r.score, 6)) for r in
             search.search(table, table.where("doc_id % 25 = 0"), k=5).collect()}
    counts = [Counter(words(text)) for text in texts]
    frequency = Counter(term for own in counts for term in own)
    mean = sum(sum(own.values()) for own in counts) / 300
    want = {}
    for query in range(0, 300, 25):
        scores = [(-round(sum(np.log1p((300 - frequency[t] + 0.5) / (frequency[t] + 0.5)) * own[t] * 2.2
                              / (own[t] + 1.2 * (0.25 + 0.75 * sum(own.values()) / mean))
                              for t in counts[query] if t in own), 9), n) for n, own in enumerate(counts)]
        want |= {(query, rank + 1): (n, round(-score, 6)) for rank, (score, n) in
                 enumerate(sorted(s for s in scores if s[0])[:5])}
    assert found == want


def test_search_meets_queries_in_blocks(spark, monkeypatch):
    """No row that a task takes holds all queries, and the blocks find what one block does."""
    draw = random.Random(4)
    texts = [" ".join(f"t{int(draw.expovariate(0.05))}" for _ in range(30)) for _ in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    whole = sorted(search.search(table, table).collect())
    packed, pack = spark.sparkContext.accumulator(0), search.pack_questions

    def counted(rows):
        packed.add(1)
        return pack(rows)

    monkeypatch.setattr(search, "pack_questions", counted)
    monkeypatch.setattr(search, "QUERY_TERMS", 500)
    assert sorted(search.search(table, table).collect()) == whole
    assert packed.value > 5


def test_passages_sort_edges_in_shares(monkeypatch):
    """Sorting never takes all edges of a part at once."""
    taken, first_owners = [], passages.first_owners
    monkeypatch.setattr(passages, "first_owners", lambda *a: taken.append(len(a[0])) or first_owners(*a))
    frame = MagicMock()
    frame.sparkSession.conf.get.return_value = "8"
    passages._repeated_edges(frame, 3)
    deal = frame.mapInArrow.call_args.args[0]
    text = " ".join(f"w{n}" for n in range(4000))
    rows = list(deal(iter([pa.RecordBatch.from_pydict({"id": [1, 2], "text": [text, text]})])))
    assert sum(taken) == 2 * 3998 and max(taken) < 4000
    assert sum(len(edges.as_py()) for batch in rows for edges in batch.column("edges")) == 7 * sum(taken)


def test_large_groups_of_near_copies_keep_all_links(spark, monkeypatch):
    """Groups larger than a block, with other documents that are linked only to some of them."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    draw = random.Random(9)
    bases = [[f"b{k}w{n}" for n in range(80)] for k in range(3)]
    texts = []
    for number in range(90):
        own = list(bases[number % 3])
        for _ in range(draw.randint(0, 3)):
            own[draw.randrange(80)] = f"new{draw.randrange(50)}"
        texts.append(" ".join(own))
    sets = [{tuple(own[i:i + 5]) for i in range(len(own) - 4)} for own in map(str.split, texts)]
    root = list(range(90))
    for b in range(90):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = near_duplicates.group_near_duplicates(table).collect()
    assert {r.doc_id: r.component_id for r in groups} == dict(enumerate(root))
