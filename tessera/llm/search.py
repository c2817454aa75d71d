"""Exact search for the best documents by BM25.

The inverted index is cut into shards of some thousand documents each, and the queries into blocks.
Tasks meet each shard with each block, one such pair at a time, so their memory follows neither the
number of documents nor that of queries.  Within a shard, the postings of rare terms are added up
first.  The frequent terms have a table instead, and the largest score that each of them gives in a
block of neighbouring documents; only blocks that can still beat the worst result of a query so far
are opened.  Documents are scored with the counts of the whole corpus, so the results of all shards
can be merged as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import give_back, parts, ranges
from tessera.llm.files import storage
from tessera.llm.stored import stored
from tessera.llm.words import WordHashes
from tessera.session import scratch_path

PART_BYTES = 16 << 20
BLOCK = 64

#: A term is frequent if at least one of so many documents of a shard has it.
FREQUENT = 32

#: Scores and postings that are held at a time, and terms in a block of queries.
CELLS = 1 << 20
QUERY_TERMS = 1 << 20

#: Shards that a task opens one after the other, at most on average.
TASK_SHARDS = 32
K1, B = 1.2, 0.75

QUERIES = "queries binary, ends binary, asked binary, weights binary, numbers binary"
INDEX = ("shard long, documents long, words long, ids binary, lengths binary, terms binary, "
         "starts binary, places binary, counts binary")


def terms_of(text: bytes | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of a text, letters A to Z in lower case, and how often each occurs."""
    return np.unique(hashes.of((text or b"").lower().split()), return_counts=True)


def build_index(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The shards of the index, a row each."""
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start, length in parts(batch.column("text"), PART_BYTES):
                part = batch.slice(start, length)
                found = [terms_of(value, hashes) for value in part.column("text").to_pylist()]
                terms = np.concatenate([t for t, _ in found])
                counts = np.concatenate([c for _, c in found])
                places = np.repeat(np.arange(len(found)), [len(t) for t, _ in found])
                order = np.argsort(terms, kind="stable")
                distinct, starts = np.unique(terms[order], return_index=True)
                lengths = np.array([c.sum() for _, c in found], "<i8")
                ids = part.column("id").to_numpy()
                sizes = [int(ids[0]), len(ids), int(lengths.sum())]
                row = [ids.astype("<i8"), lengths, distinct,
                       np.r_[starts, len(terms)].astype("<i8"), places[order].astype("<i4"),
                       counts[order].astype("<i4")]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([size], pa.int64()) for size in sizes),
                     *(pa.array([column.tobytes()], pa.binary()) for column in row)],
                    ["shard", "documents", "words", "ids", "lengths", "terms", "starts", "places", "counts"])

    return source.mapInArrow(index, INDEX)


class Questions:
    """A block of queries: where the terms of each end, and the number of each term among the distinct
    ones of the block, which have their weights."""

    def __init__(self, row: dict):
        kinds = {"queries": "<i8", "ends": "<i8", "asked": "<u8", "weights": "<f8", "numbers": "<i4"}
        for name, kind in kinds.items():
            setattr(self, name, np.frombuffer(row[name], kind))
        self.starts = np.r_[0, self.ends]


def pack_questions(table: pa.Table) -> pa.Table:
    """One row with the queries of ``query, term, weight``."""
    query, term, weight = (table.column(name).to_numpy() for name in ("query", "term", "weight"))
    order = np.argsort(query, kind="stable")
    queries, starts = np.unique(query[order], return_index=True)
    asked, first, numbers = np.unique(term.view("<u8"), return_index=True, return_inverse=True)
    columns = {"queries": queries.astype("<i8"), "ends": np.r_[starts[1:], len(query)].astype("<i8"),
               "asked": asked, "weights": weight[first], "numbers": numbers[order].astype("<i4")}
    return pa.table({name: pa.array([column.tobytes()], pa.binary()) for name, column in columns.items()})


class Best:
    """The ``k`` best documents so far for each query of a block, ties by smaller id."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k, self.least = queries, k, np.zeros(len(queries))
        self.rows, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(rows):
            return
        rows, ids = np.r_[self.rows, rows], np.r_[self.ids, ids]
        scores = np.r_[self.scores, scores.round(9)]
        order = np.lexsort((ids, -scores, rows))
        rank = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.rows, self.ids, self.scores = rows[order], ids[order], scores[order]
        full = rank == self.k - 1
        self.least[self.rows[full]] = self.scores[full]


class Shard:
    """One shard, ready for queries."""

    def __init__(self, row: dict, mean_length: float):
        kinds = {"ids": "<i8", "lengths": "<i8", "terms": "<u8", "starts": "<i8", "places": "<i4",
                 "counts": "<i4"}
        for name, kind in kinds.items():
            setattr(self, name, np.frombuffer(row[name], kind))
        norm = K1 * (1 - B + B * self.lengths / max(mean_length, 1e-9))
        self.gains = self.counts * (K1 + 1) / (self.counts + norm[self.places])
        self.sizes = np.diff(self.starts)
        most = np.argsort(-self.sizes, kind="stable")[:max(1, CELLS // len(self.ids))]
        frequent = most[self.sizes[most] * FREQUENT >= len(self.ids)]
        self.column = np.full(len(self.terms), -1)
        self.column[frequent] = np.arange(len(frequent))
        postings = ranges(self.starts[frequent], self.sizes[frequent])
        self.table = np.zeros((len(self.ids), len(frequent)))
        self.table[self.places[postings],
                   np.repeat(np.arange(len(frequent)), self.sizes[frequent])] = self.gains[postings]
        self.blocks = np.arange(0, len(self.ids), BLOCK)
        self.most = np.maximum.reduceat(self.table, self.blocks)
        self.rough = self.table.astype(np.float32)

    def answer(self, asked: Questions, best: Best) -> None:
        """Adds the documents that score above 0 and are among the best."""
        if not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, asked.asked), len(self.terms) - 1)
        at = np.where(self.terms[at] == asked.asked, at, -1)
        place = at[asked.numbers]
        row = np.repeat(np.arange(len(asked.queries)), np.diff(asked.starts))
        known = place >= 0
        place, row, weight = place[known], row[known], asked.weights[asked.numbers[known]]
        column = self.column[place]
        sizes = np.where(column < 0, self.sizes[place], 0)
        cells = np.bincount(row, sizes, len(asked.queries)) + max(self.table.shape)
        part = np.cumsum(cells) // CELLS
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for first, last in zip(edges, edges[1:]):
            own = slice(*np.searchsorted(row, [first, last]))
            rows, places, scores = self._answer(row[own] - first, place[own], weight[own], column[own],
                                                best.least[first:last], best.k)
            best.add(rows + first, self.ids[places], scores)

    def _answer(self, row: np.ndarray, place: np.ndarray, weight: np.ndarray, column: np.ndarray,
                least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, places and scores of all documents that reach what the query has as ``least``."""
        count, size = len(least), len(self.ids)
        frequent = column >= 0
        weights = np.zeros((count, self.table.shape[1]))
        weights[row[frequent], column[frequent]] = weight[frequent]
        row, place, weight = row[~frequent], place[~frequent], weight[~frequent]
        sizes = self.sizes[place]
        postings = ranges(self.starts[place], sizes)
        scores = np.bincount(np.repeat(row * size, sizes) + self.places[postings],
                             np.repeat(weight, sizes) * self.gains[postings], count * size)
        scores = scores.astype(float, copy=False).reshape(count, size)
        new = np.flatnonzero(least == 0)
        least = np.maximum(least - 2e-9, 1e-300)
        bounds = np.maximum.reduceat(scores, self.blocks, axis=1) + weights @ self.most.T
        opened = bounds * (1 + 1e-9) >= least[:, None]
        # Short numbers tell which documents are worth an exact score.
        short, rough = weights.astype(np.float32), np.zeros((count, size), np.float32)
        for block in np.flatnonzero(opened.any(axis=0)).tolist():
            here = slice(block * BLOCK, (block + 1) * BLOCK)
            if opened[:, block].all():
                rough[:, here] = scores[:, here] + short @ self.rough[here].T
            else:
                rows = np.flatnonzero(opened[:, block])
                rough[rows, here] = scores[rows, here] + short[rows] @ self.rough[here].T
        if len(new) and size >= k:
            worst = np.partition(rough[new], size - k)[:, size - k].astype(float)
            least[new] = np.maximum(worst * (1 - 1e-3), 1e-300)
        rows, places = np.nonzero(rough >= np.maximum(least * (1 - 1e-3), 1e-37).astype(np.float32)[:, None])
        exact = scores[rows, places]
        for start in range(0, len(rows), 4096):
            part = slice(start, start + 4096)
            exact[part] += np.einsum("ij,ij->i", weights[rows[part]], self.table[places[part]])
        good = exact >= least[rows]
        return rows[good], places[good], exact[good]


def _only_row(path: str) -> dict[str, pa.Buffer]:
    """The binary columns of a Parquet file with one row."""
    files, place = storage(path)
    with files.open_input_file(place) as file:
        row = pq.ParquetFile(file).read(use_threads=False)
    return {name: row.column(name)[0].as_buffer() for name in row.column_names
            if pa.types.is_binary(row.schema.field(name).type)}


def _one_row_files(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder, a file for each, and read back."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.option("maxRecordsPerFile", 1).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def search(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text",
           k: int = 10) -> DataFrame:
    """``query, rank, id, score``: the ``k`` best documents for each query, ties by smaller id.

    ``queries`` has the columns of ``docs``; a query is the whole text of its row, each distinct term
    once.  A document without a common term is no result, and rows with equal keys are documents of
    their own.  A NULL text has no terms; other columns than ``key`` and ``text`` are not looked at.
    """
    index = _one_row_files(build_index(docs, key, text), "search-index")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, starts in zip(batch.column("terms"), batch.column("starts")):
                yield pa.RecordBatch.from_pydict({
                    "term": np.frombuffer(terms.as_py(), "<i8"),
                    "n": np.diff(np.frombuffer(starts.as_py(), "<i8"))})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for query, value in zip(batch.column("query"), batch.column("text")):
                terms, _ = terms_of(value.as_py(), hashes)
                yield pa.RecordBatch.from_pydict({
                    "query": pa.array([query.as_py()] * len(terms), pa.int64()),
                    "term": terms.view("<i8")})

    total, words, shards = index.select(F.coalesce(F.sum("documents"), F.lit(0)),
                                        F.coalesce(F.sum("words"), F.lit(0)), F.count("*")).first()
    mean_length = words / max(total, 1)

    frequency = (index.select("terms", "starts").mapInArrow(count, "term long, n long")
                 .groupBy("term").agg(F.sum("n").alias("n")))
    asked = queries.select(F.col(key).cast("long").alias("query"),
                           F.col(text).cast("binary").alias("text"))
    weighted = stored(
        asked.mapInArrow(split, "query long, term long").distinct().join(frequency, "term")
        .select("query", "term", F.log1p((F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight")),
        "queries")
    blocks = -(-weighted.count() // QUERY_TERMS)
    questions = _one_row_files(weighted.groupBy(F.pmod(F.xxhash64("query"), F.lit(max(1, blocks))))
                       .applyInArrow(pack_questions, QUERIES), "query-blocks")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, opened, shard = {}, None, None
        for batch in batches:
            for path, block in zip(*(column.to_pylist() for column in batch.columns)):
                if path != opened:
                    shard = None
                    give_back()
                    opened, shard = path, Shard(_only_row(path), mean_length)
                asked = Questions(_only_row(block))
                if block not in best:
                    best[block] = Best(asked.queries.copy(), k)
                shard.answer(asked, best[block])
                del asked
                give_back()
        for own in best.values():
            yield pa.RecordBatch.from_pydict({"query": own.queries[own.rows], "id": own.ids,
                                              "score": own.scores})

    # Tasks get the names of the files and open a shard and a block at a time.
    tasks = max(3 * docs.sparkSession.sparkContext.defaultParallelism, -(-shards // TASK_SHARDS))
    every = index.select(F.col("_metadata.file_path").alias("shard_file")).coalesce(tasks).crossJoin(
        questions.select(F.col("_metadata.file_path").alias("block_file")).hint("shuffle_replicate_nl"))
    answers = every.mapInArrow(answer, "query long, id long, score double")
    ranked = answers.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("cost"), "id"))), 1, k).alias("best"))
    return ranked.select("query", F.posexplode("best").alias("rank", "found")).select(
        "query", (F.col("rank") + 1).alias("rank"), "found.id", (-F.col("found.cost")).alias("score"))
