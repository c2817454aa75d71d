"""Quality rules for texts: basic counts and repetition found with suffix arrays.

Words are runs of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.batches import parts

SYMBOLS = b"#*$%&|<>"
_NO_WORD_STARTS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))  # and no code point starts there

#: Texts are gathered up to this size for one suffix array.
PART_BYTES = 4 << 20

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "repeated_words", "longest_repeat")


def suffix_ranks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The place of each suffix in sorted order, and the places by the first 1, 2, 4, ... symbols,
    where equal beginnings share a place.

    Each step doubles the compared length and sorts only suffixes that still share their place.
    """
    n = len(symbols)
    counts = np.bincount(symbols)
    rank = (np.cumsum(counts) - counts)[symbols]
    tied = np.flatnonzero(counts[symbols] > 1)
    steps, length = [rank], 1
    while len(tied):
        later = tied + length
        after = np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0)
        order = np.argsort(rank[tied] * (n + 1) + after)
        tied, after = tied[order], after[order]
        place = rank[tied]
        new_place = np.r_[True, place[1:] != place[:-1]]
        new_key = new_place | np.r_[True, after[1:] != after[:-1]]
        at = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(new_place, at, 0))
        same = np.maximum.accumulate(np.where(new_key, at, 0))
        rank = rank.copy()
        rank[tied] = place + same - first
        steps.append(rank)
        alone = new_key & np.r_[new_key[1:], True]
        tied = np.sort(tied[~alone])
        length *= 2
    return rank, steps


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run of symbols from there that also starts at
    another position: the larger longest common prefix with its neighbours in the suffix array."""
    n = len(symbols)
    if n < 2:
        return np.zeros(n, np.int64)
    rank, steps = suffix_ranks(symbols)
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for step in range(len(steps) - 1, -1, -1):
        inside = np.maximum(left, right) < n
        same = inside & (steps[step][np.minimum(left, n - 1)] == steps[step][np.minimum(right, n - 1)])
        moved = same.astype(np.int64) << step
        common += moved
        left += moved
        right += moved
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which positions lie in the union of the spans that start at each position."""
    ends = np.maximum.accumulate(np.arange(len(lengths)) + lengths)
    return ends > np.arange(len(lengths))


def _measure(texts: list[bytes], min_repeat: int) -> dict[str, np.ndarray]:
    """The MEASURES of some texts, through one suffix array over all their words.  The
    same word has another symbol in each text, so nothing repeats across texts."""
    fresh = count()
    symbols, sizes, lines_again = [], [], []
    for text in texts:
        words = text.split()
        symbols.append(np.fromiter(map(defaultdict(fresh.__next__).__getitem__, words), np.int64,
                                   len(words)))
        sizes.append(len(words))
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        lines_again.append(len(lines) - len(set(lines)))
    lengths = repeat_lengths(np.concatenate(symbols))
    ends = np.cumsum(sizes)
    sums = np.zeros(len(lengths) + 1, np.int64)

    def per_text(flags: np.ndarray) -> np.ndarray:
        np.cumsum(flags, out=sums[1:])
        return sums[ends] - sums[ends - sizes]

    longest = np.zeros(len(texts), np.int64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        longest[filled] = np.maximum.reduceat(lengths, (ends - sizes)[filled])
    return {
        "n_words": np.array(sizes, np.int64),
        "word_chars": np.array([len(t.translate(None, _NO_WORD_STARTS)) for t in texts], np.int64),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array(lines_again, np.int64),
        "n_repeat_words": per_text(covered(np.where(lengths >= 3, 3, 0))),
        "repeated_words": per_text(covered(np.where(lengths >= min_repeat, lengths, 0))),
        "longest_repeat": longest,
    }


def text_measures(docs: DataFrame, text: str = "text", min_repeat: int = 8) -> DataFrame:
    """``docs`` with the columns MEASURES, which replace columns of these names.

    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words`` words
    in 3-word windows found twice or more; ``repeated_words`` words in repeated runs of at least
    ``min_repeat`` words; ``longest_repeat`` the words of the longest run that occurs twice.
    First occurrences count too.  A NULL text has no words.
    """
    source = docs.drop(*MEASURES)
    schema = StructType([*source.schema, *(StructField(name, LongType()) for name in MEASURES)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in parts(batch.column(text), PART_BYTES):
                part = batch.slice(start, length)
                found = _measure([value or b"" for value in
                                  part.column(text).cast(pa.binary()).to_pylist()], min_repeat)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(found[name]) for name in MEASURES)],
                    [*part.schema.names, *MEASURES])

    return source.mapInArrow(measure, schema)


def judge_texts(docs: DataFrame, text: str = "text", min_words: int = 50,
                max_repeat_percent: int = 50, min_repeat: int = 8, max_covered_percent: int = 30,
                max_longest_repeat: int = 100) -> DataFrame:
    """``docs`` with the MEASURES and two verdicts, in columns that replace others of their names.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in
    repeated 3-word windows.  ``kept``: not so, and runs of at least ``min_repeat`` words that
    repeat inside the document cover at most ``max_covered_percent`` of it, none of them longer
    than ``max_longest_repeat`` words.
    """
    measures = text_measures(docs, text, min_repeat)
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    repeats = ((100 * F.col("repeated_words") > max_covered_percent * F.col("n_words"))
               | (F.col("longest_repeat") > max_longest_repeat))
    return (measures.withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & ~repeats))
