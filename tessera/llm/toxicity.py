"""Toxic passages in texts, tagged by a linear-chain conditional random field.

Only documents are labelled, so tokens get their labels first: in a toxic document, words count as toxic
that have something in common (the word itself or its beginning) which toxic documents have far more
often than others.  The field learns from these tokens and weighs a word together with its neighbours.
Its marginal probabilities, added up, give a document's score, and runs of probable tokens its offending
passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.batches import parts

PART_BYTES = 8 << 20
BUCKETS = 1 << 20
BEGINNINGS = range(3, 17)  # bytes
LONGEST_WORD = 32
MARKS = "\"'`.,;:!?()[]{}<>|*#$%&_-"

_words_in = re.compile(r"[^ \t-\r]+").finditer
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The tokens of some texts: distinct words with their features, the word of each token, and where
    each text ends.  A text without words has one empty token."""

    features: np.ndarray
    index: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        plain = pc.ascii_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
        lists = pc.ascii_split_whitespace(plain)
        encoded = lists.flatten().dictionary_encode()
        return cls(features_of(pc.utf8_trim(encoded.dictionary, MARKS)), encoded.indices.to_numpy(),
                   lists.offsets.to_numpy()[1:].astype(np.int64) - lists.offsets[0].as_py())

    @property
    def first(self) -> np.ndarray:
        """Whether each token begins a text."""
        first = np.zeros(len(self.index), bool)
        first[np.r_[0, self.ends[:-1]]] = True
        return first


def features_of(words: pa.Array) -> np.ndarray:
    """A row per word of numbers under BUCKETS: one for the word, and one for each of its beginnings; 0
    where it is too short."""
    letters = np.zeros((len(words), LONGEST_WORD), np.uint8)
    cut = pc.binary_slice(words.cast(pa.binary()), 0, LONGEST_WORD)
    sizes = pc.binary_length(cut).to_numpy().astype(np.int64)
    letters[np.arange(LONGEST_WORD) < sizes[:, None]] = np.frombuffer(
        b"".join(cut.to_pylist()), np.uint8)
    features = np.zeros((len(words), 1 + len(BEGINNINGS)), np.int64)
    value = np.zeros(len(words), np.uint64)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    for place in range(LONGEST_WORD):
        value = np.where(place < sizes, (value + letters[:, place] + np.uint64(1)) * _FACTOR, value)
        value ^= value >> np.uint64(29)
        if place + 1 in BEGINNINGS:
            features[:, place + 2 - BEGINNINGS.start] = np.where(
                place + 1 < sizes, value * _FACTOR >> shift, 0)
    features[:, 0] = np.where(sizes > 0, (value + np.uint64(7)) * _FACTOR >> shift, 0)
    return features


def messages(odds: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages (rows of two: clean, toxic) of one chain of tokens.

    ``odds`` speak for toxic, ``moves`` weighs each state after each other.  A token that begins a text
    forgets what stands before it, so any number of texts make one chain.  The chain is folded into
    about as many columns as rows, and all columns are worked through side by side.
    """
    size = len(odds)
    rows = max(1, int(np.sqrt(size) / 2))
    columns = -(-size // rows)
    weight = np.ones(rows * columns)
    weight[:size] = odds
    fresh = np.ones(rows * columns, bool)
    fresh[:size] = first
    weight, fresh = (x.reshape(columns, rows).T.copy() for x in (weight, fresh))
    # steps[i][j]: from state i at the token before to state j at this one
    steps = [[np.where(fresh, 1.0, moves[i, j]) * (weight if j else 1.0) for j in (0, 1)] for i in (0, 1)]

    whole = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, columns)).copy()
    for row in range(rows):
        (a, b), (c, d) = ((x[row] for x in side) for side in steps)
        whole = np.stack([whole[:, 0] * a + whole[:, 1] * c, whole[:, 0] * b + whole[:, 1] * d], axis=1)
        whole /= whole.sum(axis=(0, 1))
    forward, backward = np.empty((rows, 2, columns)), np.empty((rows, 2, columns))
    start, end = np.full((2, columns), 0.5), np.full((2, columns), 0.5)
    for column in range(1, columns):
        now = start[:, column - 1] @ whole[:, :, column - 1]
        start[:, column] = now / now.sum()
    for column in range(columns - 2, -1, -1):
        now = whole[:, :, column + 1] @ end[:, column + 1]
        end[:, column] = now / now.sum()
    for row in range(rows):
        (a, b), (c, d) = ((x[row] for x in side) for side in steps)
        start = np.stack([start[0] * a + start[1] * c, start[0] * b + start[1] * d])
        start /= start.sum(axis=0)
        forward[row] = start
    for row in range(rows - 1, -1, -1):
        backward[row] = end
        (a, b), (c, d) = ((x[row] for x in side) for side in steps)
        end = np.stack([a * end[0] + b * end[1], c * end[0] + d * end[1]])
        end /= end.sum(axis=0)
    return tuple(x.transpose(2, 0, 1).reshape(-1, 2)[:size] for x in (forward, backward))


@dataclass
class Tagger:
    """Weights of features, of moves between the states, and of a text's sums for its score."""

    weights: np.ndarray
    moves: np.ndarray
    scorer: np.ndarray

    def odds(self, words: Words) -> np.ndarray:
        scores = self.weights[words.features].sum(axis=1) + self.moves[2, 0]
        return np.exp(np.clip(scores, -30, 30))[words.index]

    def marginals(self, words: Words) -> np.ndarray:
        """The probability of each token to be toxic."""
        both = np.multiply(*messages(self.odds(words), words.first, np.exp(self.moves[:2])))
        return both[:, 1] / both.sum(axis=1)


def text_sums(chances: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row per text: a constant, the logarithms of its expected toxic tokens and of their share, and
    the highest chance."""
    starts = np.r_[0, ends[:-1]]
    total = np.add.reduceat(chances, starts)
    return np.stack([np.ones(len(ends)), np.log(total + 0.1), np.log(total / (ends - starts) + 1e-3),
                     np.maximum.reduceat(chances, starts)], axis=1)


def token_labels(words: Words, toxic: np.ndarray, least: float) -> np.ndarray:
    """Labels of tokens from labels of texts.  A feature marks toxic words if the number of toxic texts
    that have it is ``least`` standard deviations over what is to be expected."""
    counts = np.zeros((2, BUCKETS))
    for text, (start, end) in enumerate(zip(np.r_[0, words.ends[:-1]], words.ends)):
        own = np.unique(words.features[np.unique(words.index[start:end])])
        counts[int(toxic[text]), own] += 1
    share = toxic.mean()
    found = counts.sum(axis=0)
    surplus = (counts[1] - share * found) / np.sqrt(share * (1 - share) * found + 1)
    pure = counts[1] / share > 8 * counts[0] / (1 - share)
    marked = (surplus >= least) & pure
    marked[0] = False
    of_token = np.repeat(toxic, np.diff(words.ends, prepend=0))
    return marked[words.features].any(axis=1)[words.index] & of_token


def fit(texts: pa.Array, toxic: np.ndarray, share: float, least: float = 5.0, rounds: int = 25,
        decay: float = 1e-3) -> Tagger:
    """A tagger from labelled texts, by gradient steps on the likelihood of all token labels.  ``share``
    is that of toxic texts where these were chosen from."""
    words = Words.of(texts)
    labels = token_labels(words, toxic, least)
    first, size = words.first, len(words.index)
    tagger = Tagger(np.zeros(BUCKETS), np.array([[0.0, -2.0], [0.0, 0.0], [-2.0, 0.0]]), np.zeros(4))
    before = np.r_[False, labels[:-1]]
    inner = ~first
    seen = np.bincount(2 * before[inner] + labels[inner], minlength=4).reshape(2, 2)
    squares = [np.full(BUCKETS, 1e-8), np.full((3, 2), 1e-8)]
    for _ in range(rounds):
        odds = tagger.odds(words)
        forward, backward = messages(odds, first, np.exp(tagger.moves[:2]))
        both = forward * backward
        surplus = labels - both[:, 1] / both.sum(axis=1)
        of_word = np.bincount(words.index, surplus, len(words.features))
        slope = np.bincount(words.features.reshape(-1), np.repeat(of_word, words.features.shape[1]), BUCKETS)
        slope -= decay * size ** 0.5 * tagger.weights
        slope[0] = 0
        # Chances of each move from the token before, without those into a text.
        weigh = np.exp(tagger.moves[:2])
        later = np.stack([backward[1:, 0], odds[1:] * backward[1:, 1]])
        joint = np.stack([weigh[i, j] * forward[:-1, i] * later[j] for i in (0, 1) for j in (0, 1)])
        joint *= inner[1:] / joint.sum(axis=0)
        moves = np.r_[seen - joint.sum(axis=1).reshape(2, 2), [[surplus.sum(), 0]]]
        moves[0, 0] = 0
        for value, step, square in zip((tagger.weights, tagger.moves), (slope, moves), squares):
            square += step ** 2
            value += 0.5 * step / np.sqrt(square)
    weights = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    tagger.scorer = logistic(text_sums(tagger.marginals(words), words.ends), toxic, weights)
    return tagger


def logistic(rows: np.ndarray, labels: np.ndarray, counts: np.ndarray,
             penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method; each row counts ``counts`` times."""
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows * (counts * chance * (1 - chance))[:, None]).T @ rows + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curve, rows.T @ (counts * (labels - chance)) - penalty * weights)
    return weights


def fit_tagger(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
               label: str = "toxic", most_texts: tuple[int, int] = (2000, 1000),
               most_bytes: int = 50_000) -> Tagger:
    """A tagger from documents that ``labels`` (``key`` and ``label``, 0 or 1) covers.

    It learns from a sample of bounded size: up to ``most_texts`` documents with the labels 0 and 1,
    picked by a hash of their keys, without those of over ``most_bytes``.  Where one of the labels is missing, all
    texts get the same score.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("label"))
    share = known.agg(F.avg("label")).first()[0] or 0.0
    flat = Tagger(np.zeros(BUCKETS, np.float32), np.array([[0.0, 0], [0, 0], [-30, 0]]), np.zeros(4))
    flat.scorer[0] = np.log((share + 1e-3) / (1 - share + 1e-3))
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(most_texts[value])
              for value in (0, 1)]
    texts = docs.select(key, F.col(text).cast("string").alias("text")).where(
        F.octet_length("text") <= most_bytes)
    sample = (texts.join(F.broadcast(chosen[0].union(chosen[1])), key).repartition(1)
              .sortWithinPartitions(key, "text").select("text", "label"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if rows is None or len(pc.unique(rows.column("label"))) < 2:
            return
        found = fit(rows.column("text").chunk(0), rows.column("label").to_numpy() == 1, share)
        yield pa.RecordBatch.from_pydict({
            "weights": [found.weights.astype(np.float32).tobytes()],
            "moves": [found.moves.tobytes()], "scorer": [found.scorer.tobytes()]})

    learned = sample.mapInArrow(learn, "weights binary, moves binary, scorer binary").first()
    return flat if learned is None else Tagger(
        np.frombuffer(learned.weights, np.float32), np.frombuffer(learned.moves).reshape(3, 2),
        np.frombuffer(learned.scorer))


def passages(text: str, chances: np.ndarray) -> list[dict[str, float]]:
    """Runs of tokens that are rather toxic than not: first character, length and highest chance."""
    likely = np.flatnonzero(chances >= 0.5)
    if not len(likely):
        return []
    words = [word.span() for word in _words_in(text)]
    runs = np.split(likely, np.flatnonzero(np.diff(likely) > 1) + 1)
    return [{"start": words[run[0]][0], "length": words[run[-1]][1] - words[run[0]][0],
             "chance": float(chances[run].max())} for run in runs]


def tag_texts(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic, and ``toxic_passages``, an array
    of ``start`` and ``length`` in characters and the highest ``chance`` of a word in it.  They replace
    columns of these names.  Texts that are NULL or have no words get the score of an innocent one."""
    source = docs.drop("toxicity", "toxic_passages")
    passage = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("chance", pa.float64())])
    schema = StructType([*source.schema, *StructType.fromDDL(
        "toxicity double, toxic_passages array<struct<start: long, length: long, chance: double>>")])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in parts(batch.column(text), PART_BYTES):
                part = batch.slice(start, length)
                texts = part.column(text)
                words = Words.of(texts)
                chances = tagger.marginals(words)
                scores = text_sums(chances, words.ends) @ tagger.scorer
                found: list = [[]] * length
                likely = np.searchsorted(words.ends, np.flatnonzero(chances >= 0.5), side="right")
                for row in np.unique(likely).tolist():
                    first = words.ends[row - 1] if row else 0
                    found[row] = passages(texts[row].as_py(), chances[first:words.ends[row]])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(1 / (1 + np.exp(-np.clip(scores, -500, 500)))),
                     pa.array(found, pa.list_(passage))], schema.names)

    return source.mapInArrow(tag, schema)
