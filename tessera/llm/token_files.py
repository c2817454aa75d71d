"""Token ids of a corpus in succinct files.

Each file is a wavelet matrix over the ids of consecutive documents: one row of bits per binary
digit of the ids, the highest first, where each row is in the order that the rows above sort the ids
into.  A directory of counts makes the number of ones before any place a matter of one short sum, so
a single id, the number of times a token occurs in any range, and the place of its n-th occurrence
are found without unpacking the file, which takes two bytes an id for a vocabulary of 50,000.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.batches import parts
from tessera.llm.files import storage
from tessera.llm.stored import stored
from tessera.llm.tokens import tokenizer_encoder

MAGIC = b"TESSERA1"
PART_BYTES = 16 << 20
WORD = 512  # bits per entry of the directory of counts
SORTED_AT_ONCE = 1 << 17


def _sorted_by(ones: np.ndarray, zeros: int) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Where a row's places go when those with a zero move before those with a one: parts of the row that
    fit the processor's cache, places in the part, and the part of the new order that takes them."""
    next_zero, next_one = 0, zeros
    for start in range(0, len(ones), SORTED_AT_ONCE):
        part = slice(start, start + SORTED_AT_ONCE)
        places = np.flatnonzero(~ones[part])
        yield part, places, slice(next_zero, next_zero + len(places))
        next_zero += len(places)
        places = np.flatnonzero(ones[part])
        yield part, places, slice(next_one, next_one + len(places))
        next_one += len(places)


def build(ids: np.ndarray, documents: list[int], lengths: list[int]) -> bytes:
    """The content of a file: ids of consecutive documents, their keys and their lengths."""
    order = ids.astype(np.uint32)
    digits = max(1, int(order.max(initial=0)).bit_length())
    order = order.astype(np.uint16) if digits <= 16 else order
    rows, zeros = [], []
    for digit in range(digits - 1, -1, -1):
        ones = order & order.dtype.type(1 << digit) != 0
        bits = np.packbits(ones, bitorder="little")
        bits = np.r_[bits, np.zeros(-len(bits) % (WORD // 8), np.uint8)]
        counts = np.cumsum(np.bitwise_count(bits.view(np.uint64)).reshape(-1, WORD // 64).sum(axis=1))
        rows += [np.r_[0, counts].astype("<u4").tobytes(), bits.tobytes()]
        zeros.append(len(ones) - int(np.count_nonzero(ones)))
        before, order = order, np.empty_like(order)
        for part, places, sorted_part in _sorted_by(ones, zeros[-1]):
            order[sorted_part] = before[part][places]
    head = json.dumps({"ids": len(ids), "digits": digits, "documents": len(documents),
                       "zeros": zeros}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(head)), head, np.array(documents, "<i8").tobytes(),
                     np.array(lengths, "<i8").tobytes(), *rows])


class TokenFile:
    """Reader over the bytes of a file, which may be a memory map."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        size = struct.unpack("<I", data[8:12])[0]
        head = json.loads(bytes(data[12:12 + size]))
        self.size, self.digits, self.zeros = head["ids"], head["digits"], head["zeros"]
        at = 12 + size

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            values = np.frombuffer(data, kind, count, at)
            at += values.nbytes
            return values

        self.documents = take("<i8", head["documents"])
        self.lengths = take("<i8", head["documents"])
        words = -(-self.size // WORD)
        self.rows = [(take("<u4", words + 1), take("u1", words * WORD // 8))
                     for _ in range(self.digits)]

    def _ones(self, row: int, place: int) -> int:
        """Ones before a place of a row."""
        counts, bits = self.rows[row]
        word, rest = divmod(place, WORD)
        part = np.unpackbits(bits[word * WORD // 8:place // 8 + 1], bitorder="little")
        return int(counts[word]) + int(part[:rest].sum())

    def _step(self, row: int, place: int, one: bool) -> int:
        ones = self._ones(row, place)
        return self.zeros[row] + ones if one else place - ones

    def __getitem__(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        value = 0
        for row, (_, bits) in enumerate(self.rows):
            one = bool(bits[place // 8] >> (place % 8) & 1)
            value = 2 * value + one
            place = self._step(row, place, one)
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the last row's order has the occurrences of a token between two places."""
        if token >> self.digits:
            return 0, 0
        for row in range(self.digits):
            one = bool(token >> (self.digits - 1 - row) & 1)
            start, stop = self._step(row, start, one), self._step(row, stop, one)
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often a token occurs from ``start`` up to ``stop``."""
        first, last = self._range(token, start, self.size if stop is None else stop)
        return last - first

    def find(self, token: int, nth: int = 0) -> int:
        """The place of the occurrence of a token with ``nth`` others before it."""
        first, last = self._range(token, 0, self.size)
        if not 0 <= nth < last - first:
            raise IndexError(nth)
        place = first + nth
        for row in range(self.digits - 1, -1, -1):
            one = bool(token >> (self.digits - 1 - row) & 1)
            rank = place - self.zeros[row] if one else place
            low, high = 0, self.size
            while low < high:  # the last place with ``rank`` such digits before it
                middle = (low + high + 1) // 2
                ones = self._ones(row, middle)
                low, high = (middle, high) if (ones if one else middle - ones) <= rank \
                    else (low, middle - 1)
            place = low
        return place

    def ids(self) -> np.ndarray:
        """All ids, from the lowest digit up to the highest."""
        values = np.zeros(self.size, np.uint16 if self.digits <= 16 else np.uint32)
        for row in range(self.digits - 1, -1, -1):
            ones = np.unpackbits(self.rows[row][1], count=self.size, bitorder="little").view(bool)
            values[self.zeros[row]:] |= values.dtype.type(1 << self.digits - 1 - row)
            after, values = values, np.empty_like(values)
            for part, places, sorted_part in _sorted_by(ones, self.zeros[row]):
                values[part][places] = after[sorted_part]
        return values.astype("<u4")


def write(docs: DataFrame, folder: str, model: bytes, key: str = "doc_id", text: str = "text",
          end_id: int = 2, file_ids: int = 1 << 23) -> DataFrame:
    """Encodes all texts in ascending order of ``key`` and writes them under ``folder``; each
    document ends with ``end_id``, and a NULL text is only that.

    Returns the list of files, ``path, first, ids`` and ``start``, the ids in all files before.
    Files hold about ``file_ids`` ids, whole documents each.  A task that is run again writes new
    files, and only those of finished tasks are listed.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = source.repartitionByRange(tasks, "id").sortWithinPartitions("id", "text")
    end = np.array([end_id], "<u4").tobytes()

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(model)
        system, path = storage(folder)
        waiting: list[tuple[int, bytes]] = []

        def flush() -> pa.RecordBatch:
            keys, packed = zip(*waiting)
            ids = np.frombuffer(b"".join(packed), "<u4")
            system.create_dir(path, recursive=True)
            name = f"{uuid.uuid4().hex}.tokens"
            with system.open_output_stream(f"{path}/{name}", compression=None) as file:
                file.write(build(ids, list(keys), [len(p) // 4 for p in packed]))
            waiting.clear()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "first": [keys[0]],
                                               "ids": [len(ids)]})

        size = 0
        for batch in batches:
            for start, length in parts(batch.column("text"), PART_BYTES):
                part = batch.slice(start, length)
                for value, ids in zip(part.column("id").to_pylist(),
                                      encoder.texts(part.column("text"))):
                    waiting.append((value, ids + end))
                    size += len(ids) // 4 + 1
                    if size >= file_ids:
                        yield flush()
                        size = 0
        if waiting:
            yield flush()

    files = stored(ordered.mapInArrow(save, "path string, first long, ids long"), "token-files")
    before = Window.orderBy("first", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read(files: DataFrame) -> DataFrame:
    """The documents of listed files: ``id``, ``start`` (ids of all documents before it) and
    ``ids`` (little-endian unsigned 32-bit integers, with the end id)."""
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = storage(row["path"])
                with system.open_input_file(path) as data:
                    file = TokenFile(data.read_buffer())
                ends = np.cumsum(file.lengths)
                starts = ends - file.lengths
                offsets = (4 * np.r_[0, ends]).astype(np.int32)
                ids = pa.Array.from_buffers(pa.binary(), len(ends), [
                    None, pa.py_buffer(offsets), pa.py_buffer(file.ids())])
                yield pa.RecordBatch.from_pydict({"id": file.documents,
                                                  "start": row["start"] + starts, "ids": ids})

    return files.repartition(tasks).mapInArrow(load, "id long, start long, ids binary")
