"""Removal of word sequences that an earlier document has too.

Each run of ``window`` consecutive words is an edge of the De Bruijn graph of the corpus: it leads
from its first words to its last ones.  Edges are dealt out by fingerprint, and each group of equal
edges finds the document with the smallest key that has it.  The repeated edges of a document come
back to it, and edges that follow each other and have the same source are joined to a path: one
repeated passage, with the document that it was taken from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.batches import parts
from tessera.llm.words import WordHashes, runs_of

PART_BYTES = 12 << 20

#: The edges of a part are sorted in so many shares, which bounds the memory that sorting takes.
SHARES = 4

#: Edges travel as the low bytes of their fingerprints.  With the group they are in, this tells
#: apart the edges of a group of any usual size.
EDGE_BYTES = 7
_LOW = np.uint64((1 << 8 * EDGE_BYTES) - 1)

EXCHANGED = "bucket int, edges binary, ids binary, sources binary"
REPEATED = "id long, edges binary, sources binary"


def _packed(edges: np.ndarray) -> bytes:
    return edges.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :EDGE_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    edges = np.zeros((len(data) // EDGE_BYTES, 8), np.uint8)
    edges[:, :EDGE_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, EDGE_BYTES)
    return edges.reshape(-1).view("<u8")


def first_owners(edges: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order in which equal edges stand together; in this order, the smallest id that has the
    edge, and whether it is the edge's first place."""
    order = np.argsort(edges)
    sorted_edges = edges[order]
    first = np.r_[True, sorted_edges[1:] != sorted_edges[:-1]][:len(edges)]
    starts = np.flatnonzero(first)
    smallest = np.minimum.reduceat(ids[order], starts) if len(starts) else ids[:0]
    return order, np.repeat(smallest, np.diff(np.r_[starts, len(edges)])), first


def _by_document(ids: np.ndarray, edges: np.ndarray, sources: np.ndarray) -> pa.Table:
    """One row per document of its repeated edges."""
    order = np.argsort(ids, kind="stable")
    ids, edges, sources = ids[order], edges[order], sources[order]
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]][:len(ids)])
    stops = np.r_[starts[1:], len(ids)][:len(starts)].tolist()
    spans = list(zip(starts.tolist(), stops))
    return pa.table({"id": pa.array(ids[starts], pa.int64()),
                     "edges": pa.array([_packed(edges[a:b]) for a, b in spans], pa.binary()),
                     "sources": pa.array([sources[a:b].tobytes() for a, b in spans], pa.binary())})


def _repeated_edges(texts: DataFrame, window: int) -> DataFrame:
    """``id, edges, sources``, a row per id: the edges that a smaller id has too, with the smallest
    such id."""
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of equal edges in one part only the first goes on; the others have found a source.  So a
        # passage that many documents share reaches its group once for each part.
        hashes = WordHashes()
        for batch in batches:
            for start, length in parts(batch.column("text"), PART_BYTES):
                part = batch.slice(start, length)
                found = [runs_of(hashes.of(text.split()), window)
                         for text in part.column("text").cast(pa.binary()).fill_null(b"").to_pylist()]
                ids = np.repeat(part.column("id").to_numpy(), list(map(len, found)))
                edges = np.concatenate(found)
                del found
                share = (edges % np.uint64(buckets)).astype(np.int32) % SHARES
                for number in range(SHARES):
                    own = share == number
                    yield from send(edges[own], ids[own])

    def send(edges: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        order, owners, first = first_owners(edges, ids)
        repeats = ids[order] > owners
        late, sources = order[repeats], owners[repeats]
        sent, owners = edges[order[first]], owners[first]
        bucket = (sent % np.uint64(buckets)).astype(np.int64)
        by_bucket = np.lexsort((owners, bucket))
        edges_of = np.split(by_bucket, np.searchsorted(bucket[by_bucket], np.arange(1, buckets)))
        rows = [(k, _packed(sent[rows]), owners[rows].tobytes(), None)
                for k, rows in enumerate(edges_of) if len(rows)]
        if len(late):
            rows.append((int(late[0]) % buckets, _packed(edges[late]), ids[late].tobytes(),
                         sources.tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                ["bucket", "edges", "ids", "sources"])

    def compare(table: pa.Table) -> pa.Table:
        edges, ids, known = ([value.as_buffer() for value in table.column(name)]
                             for name in ("edges", "ids", "sources"))
        edges, ids = list(map(_unpacked, edges)), [np.frombuffer(own, np.int64) for own in ids]
        open_edges = np.concatenate([_unpacked(b""), *(
            e for e, source in zip(edges, known) if source is None)])
        open_ids = np.concatenate([np.zeros(0, np.int64), *(
            i for i, source in zip(ids, known) if source is None)])
        order, owners, _ = first_owners(open_edges, open_ids)
        late = open_ids[order] > owners
        return deal_back(
            np.concatenate([open_ids[order][late], *(
                i for i, source in zip(ids, known) if source is not None)]),
            np.concatenate([open_edges[order][late], *(
                e for e, source in zip(edges, known) if source is not None)]),
            np.concatenate([owners[late], *(
                np.frombuffer(source, np.int64) for source in known if source is not None)]))

    def deal_back(ids: np.ndarray, edges: np.ndarray, sources: np.ndarray) -> pa.Table:
        # Packed by the task that gathers a document's edges: as many rows as a shuffle has blocks.
        bucket = ids % buckets
        order = np.argsort(bucket, kind="stable")
        rows = [(k, part) for k, part in enumerate(np.split(order, np.searchsorted(
            bucket[order], np.arange(1, buckets)))) if len(part)]
        return pa.table({"bucket": pa.array([k for k, _ in rows], pa.int32()),
                         "edges": pa.array([_packed(edges[part]) for _, part in rows], pa.binary()),
                         "ids": pa.array([ids[part].tobytes() for _, part in rows], pa.binary()),
                         "sources": pa.array([sources[part].tobytes() for _, part in rows],
                                             pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        edges, ids, sources = (b"".join(table.column(name).to_pylist())
                               for name in ("edges", "ids", "sources"))
        return _by_document(np.frombuffer(ids, np.int64), _unpacked(edges),
                            np.frombuffer(sources, np.int64))

    return (texts.mapInArrow(deal, EXCHANGED).groupBy("bucket").applyInArrow(compare, EXCHANGED)
            .groupBy("bucket").applyInArrow(gather, REPEATED))


def passages(edges: np.ndarray, repeated: np.ndarray, sources: np.ndarray,
             window: int) -> list[dict[str, int]]:
    """Paths of consecutive repeated edges with one source: first word, number of words, source."""
    if not len(repeated) or not len(edges):
        return []
    order = np.lexsort((sources, repeated))
    repeated, sources = repeated[order], sources[order]
    low = edges & _LOW
    at = np.minimum(np.searchsorted(repeated, low), len(repeated) - 1)
    places = np.flatnonzero(repeated[at] == low)
    source = sources[at[places]]
    begins = np.r_[True, (np.diff(places) > 1) | (np.diff(source) != 0)][:len(places)]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.r_[starts, len(places)])
    return [{"start": start, "length": count + window - 1, "source": origin} for start, count, origin
            in zip(places[starts].tolist(), counts.tolist(), source[starts].tolist())]


def cut(text: bytes, found: list[dict[str, int]]) -> tuple[bytes, int, int]:
    """The text without the words of the passages and the white space after them, its words before
    and the words removed.  A text without passages stays as it is."""
    words = text.split()
    removed = np.zeros(len(words) + 1, np.int64)
    for passage in found:
        removed[passage["start"]] += 1
        removed[passage["start"] + passage["length"]] -= 1
    removed = np.cumsum(removed[:-1]) > 0
    if not removed.any():
        return text, len(words), 0
    kept, at = [], 0
    for word, gone in zip(words, removed.tolist()):
        begin = text.index(word, at)
        if not gone:
            kept.append(text[at:begin + len(word)])
        elif kept and not kept[-1].isspace() and begin > at:
            kept.append(text[at:begin])
        at = begin + len(word)
    return b"".join(kept), len(words), int(removed.sum())


FOUND = {"n_words": "bigint", "n_removed": "bigint",
         "passages": "array<struct<start: bigint, length: bigint, source: bigint>>"}


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    window: int = 13) -> DataFrame:
    """Documents without the words that lie in a run of ``window`` words which starts in a document
    with a smaller key too.

    Returns ``docs`` with what is left of the text, its white space included, and the columns
    ``n_words`` and ``n_removed`` (words before, and removed) and ``passages`` (the repeated
    passages: ``start`` and ``length`` in words, and ``source``, a smaller key that has them),
    which replace others of these names.  Runs are looked up in the input, not in what is left of
    it.  NULL texts have no words and stay NULL; ``key`` is an integer, and rows with equal keys
    take nothing from each other.
    """
    repeated = (_repeated_edges(docs.select(F.col(key).cast("long").alias("id"),
                                            F.col(text).cast("string").alias("text")), window)
                .select(F.col("id").alias("__id"), F.struct("edges", "sources").alias("__repeated")))
    whole = docs.drop(*FOUND)
    joined = whole.join(repeated, F.col(key).cast("long") == F.col("__id"), "left").drop("__id")
    empty = docs.sparkSession.createDataFrame([], ", ".join(f"{n} {t}" for n, t in FOUND.items()))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        passage = pa.struct([(name, pa.int64()) for name in ("start", "length", "source")])
        for batch in batches:
            for start, length in parts(batch.column(text), PART_BYTES):
                part = batch.slice(start, length)
                rows = []
                for value, edges in zip(part.column(text).cast(pa.binary()).to_pylist(),
                                        part.column("__repeated")):
                    edges = edges.as_py()
                    found = passages(
                        runs_of(hashes.of(value.split()), window),
                        _unpacked(edges["edges"]), np.frombuffer(edges["sources"], np.int64),
                        window) if edges else []
                    rows.append((*(cut(value, found) if value else (value, 0, 0)), found))
                left, words, removed, found = zip(*rows)
                columns = dict(zip(part.schema.names, part.columns))
                del columns["__repeated"]
                columns[text] = pa.array(left, pa.binary()).cast(pa.string())
                columns |= {"n_words": pa.array(words, pa.int64()),
                            "n_removed": pa.array(removed, pa.int64()),
                            "passages": pa.array(found, pa.list_(passage))}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return joined.mapInArrow(remove, StructType([*whole.schema, *empty.schema]))
