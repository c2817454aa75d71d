"""Packing of tokenized documents into training sequences of fixed length, in document order.

Documents follow each other as one stream of ids, and cuts are chosen by dynamic programming: a
window may end after a document, after a sentence for a small penalty, or elsewhere in a long
sentence for a larger one, and padding costs one per token.  The best start of the window that ends
at a place is the cheapest place within reach, which a queue of rising costs keeps at its front, so
the work is linear.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import parts
from tessera.llm.tokens import load_tokenizer, tokenizer_encoder

PART_BYTES = 16 << 20

#: Padding tokens that a cut is worth: after a sentence, and inside one.
SENTENCE_PENALTY = 1
WORD_PENALTY = 8


COLUMNS = [("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
           ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]


def best_cuts(ends: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Places in ``ends`` where windows end, the last included, for the least padding and
    penalties.  ``ends`` rises in steps of at most ``size``."""
    before = []
    queue = deque([(0, 0, -1)])  # cost so far plus the position, position, place in ends
    for place, (end, penalty) in enumerate(zip(ends.tolist(), penalties.tolist())):
        while queue[0][1] < end - size:
            queue.popleft()
        cost, _, start = queue[0]
        before.append(start)
        cost += size + penalty
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, end, place))
    cuts, place = [], len(before) - 1
    while place >= 0:
        cuts.append(place)
        place = before[place]
    return cuts[::-1]


@lru_cache(maxsize=2)
def sentence_marks(model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """By token id: whether a token ends with a sentence's last mark, and begins with a space."""
    tokenizer = load_tokenizer(model)
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return (np.array([token[-1:] in tuple(".!?") for token in tokens]),
            np.array([token[:1] in ("Ġ", "Ċ") for token in tokens]))


def places_to_cut(ids: np.ndarray, document_ends: np.ndarray, marks: tuple[np.ndarray, np.ndarray],
                  size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, with their penalties."""
    last, spaced = marks
    sentence_ends = np.flatnonzero(last[ids[:-1]] & spaced[ids[1:]]) + 1
    ends = np.union1d(document_ends, sentence_ends)
    gaps = np.diff(ends, prepend=0)
    step = max(1, size // 32)
    long = np.flatnonzero(gaps > step)
    inside = [np.arange(ends[k] - gaps[k] + step, ends[k], step) for k in long.tolist()]
    ends = np.union1d(ends, np.concatenate([ends[:0], *inside]))
    penalties = np.full(len(ends), WORD_PENALTY)
    penalties[np.searchsorted(ends, sentence_ends)] = SENTENCE_PENALTY
    penalties[np.searchsorted(ends, document_ends)] = 0
    return ends, penalties


class _Stream:
    """Documents that wait for their windows: keys, ids, and for each the ids that earlier windows
    took and its whole length."""

    def __init__(self, size: int, marks: tuple[np.ndarray, np.ndarray], first_sequence: int):
        self.size, self.marks, self.sequence = size, marks, first_sequence
        self.documents: list[tuple[object, np.ndarray, int, int]] = []

    def add(self, key: object, ids: np.ndarray) -> None:
        self.documents.append((key, ids, 0, len(ids)))

    def take(self, last: bool) -> dict[str, object]:
        """Columns of the pieces of all windows but the last, or of all.  The last one's documents
        stay, since more could fill it."""
        keys, ids, taken, lengths = zip(*self.documents)
        sizes = np.array(list(map(len, ids)))
        document_ends = np.cumsum(sizes)
        stream = np.concatenate(ids)
        ends, penalties = places_to_cut(stream, document_ends, self.marks, self.size)
        windows = ends[best_cuts(ends, penalties, self.size)]
        if not last:
            windows = windows[:-1]
        stop = int(windows[-1]) if len(windows) else 0

        edges = np.union1d(document_ends[document_ends < stop], windows)
        starts = np.r_[0, edges[:-1]][:len(edges)]
        document = np.searchsorted(document_ends, starts, side="right")
        window = np.searchsorted(windows, starts, side="right")
        begun = np.array(taken) - (document_ends - sizes)
        pieces = {
            "key": [keys[k] for k in document.tolist()],
            "start": starts + begun[document],
            "length": edges - starts,
            "doc_tokens": np.array(lengths)[document],
            "sequence_id": self.sequence + window,
            "offset": starts - np.r_[0, windows][window],
            "ids": pa.Array.from_buffers(pa.binary(), len(edges), [
                None, pa.py_buffer((4 * np.r_[0, edges]).astype(np.int32)),
                pa.py_buffer(stream[:stop].astype("<u4"))]),
        }
        self.sequence += len(windows)
        first = int(np.searchsorted(document_ends, stop, side="right"))
        rest = self.documents[first:]
        if rest:
            key, some, before, length = rest[0]
            used = stop - int(document_ends[first] - sizes[first])
            rest[0] = (key, some[used:].copy(), before + used, length)
        self.documents = rest
        return pieces


def pack(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text",
         size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``size`` tokens.

    Each document is encoded with the ``tokenizers`` model (the content of its JSON file) and ends
    with ``end_id``; a NULL text has only that.  Rows keep the order in which the table stores
    them, and each task packs its own part of the table without a shuffle; only the last sequence
    of a task can be much shorter than ``size``.

    Result, a row per piece: ``key``, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens`` (ids of the whole document with its end), ``sequence_id``, ``offset`` (in the
    sequence) and ``ids`` (little-endian unsigned 32-bit integers).  Equal rows are packed like
    any others.  A key named like another column of the result is an error.
    """
    if key in dict(COLUMNS):
        raise ValueError(f"a column of the result is named {key} too: rename the key")
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = (f"key {source.schema['key'].dataType.simpleString()}, start long, length long, "
              "doc_tokens long, sequence_id long, offset long, ids binary")
    end = np.array([end_id], "<u4").tobytes()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(model)
        stream = _Stream(size, sentence_marks(model), TaskContext.get().partitionId() << 40)
        columns = None
        for batch in batches:
            columns = pa.schema([("key", batch.schema.field("key").type), *COLUMNS])
            for start, length in parts(batch.column("text"), PART_BYTES):
                part = batch.slice(start, length)
                for value, ids in zip(part.column("key").to_pylist(),
                                      encoder.texts(part.column("text"))):
                    stream.add(value, np.frombuffer(ids + end, "<u4"))
                yield pa.RecordBatch.from_pydict(stream.take(last=False), columns)
        if stream.documents:
            yield pa.RecordBatch.from_pydict(stream.take(last=True), columns)

    return source.mapInArrow(place, schema).withColumnRenamed("key", key)
