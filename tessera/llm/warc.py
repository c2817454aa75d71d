"""Web archives (WARC) as a Spark data source, and the marking of repeated payloads.

``spark.read.format("warc").load(folder)`` gives one row per record.  Each file is a task.  A
record's headers are read first: a record that a pushed filter excludes is passed over, and its
payload is inflated only where the columns ask for it.  Written archives are gzipped record by
record, with each record's length in the gzip header, so that passing over is a seek; archives
without these lengths can be read too.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    Filter, In, InputPartition, StringStartsWith,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

from tessera.llm.files import storage

HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest", "date": "warc-date",
}
SCHEMA = (", ".join(f"{name} string" for name in HEADERS)
          + ", payload_length long, payload binary")

_IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_GZIP = struct.Struct("<2s2B4s2BH2sHII")  # with one extra field: both lengths of the member
_HEAD_BYTES = 2048


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = _GZIP.size + len(body) + 8
    head = _GZIP.pack(b"\x1f\x8b", 8, 4, bytes(4), 0, 255, 12, b"SL", 8, size, len(data))
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, target_uri: str | None, payload: bytes, refers_to: str | None,
           date: str) -> bytes:
    """An uncompressed record: a response, or a revisit without its payload if ``refers_to``
    names the record that has it."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    uri = "".join(" " if char.isspace() else char for char in target_uri or "")
    headers = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date, "WARC-Target-URI": uri or None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and _IDENTICAL,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_headers(head: bytes) -> dict[str, str]:
    """Headers by lower-case name, without the angle brackets around record ids."""
    headers = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            headers[name.strip().lower()] = value.strip()
    for name in ("warc-record-id", "warc-refers-to"):
        if name in headers:
            headers[name] = headers[name].removeprefix("<").removesuffix(">")
    if "warc-payload-digest" in headers:
        headers["warc-payload-digest"] = headers["warc-payload-digest"].rpartition(":")[2]
    return headers


class _Member:
    """One gzip member of an archive, inflated as far as it is asked for."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.start = file, file.tell()
        head = file.read(_GZIP.size)
        sized = len(head) == _GZIP.size and head[3] == 4 and head[12:14] == b"SL"
        self.size = _GZIP.unpack(head)[9] if sized else None
        self.inflater, self.data = zlib.decompressobj(31), b""
        self.rest = head

    def more(self) -> bool:
        """Inflates one more stretch; False at the member's end."""
        if self.inflater.eof:
            return False
        source = self.inflater.unconsumed_tail or self.rest or self.file.read(1 << 16)
        self.rest = b""
        if not source:
            raise EOFError("an archive ends inside a record")
        self.data += self.inflater.decompress(source, max(_HEAD_BYTES, len(self.data)))
        return True

    def head(self) -> bytes:
        while b"\r\n\r\n" not in self.data and self.more():
            pass
        return self.data.partition(b"\r\n\r\n")[0]

    def whole(self) -> bytes:
        while self.more():
            pass
        return self.data

    def pass_over(self) -> None:
        """Moves the file to the next member: at once if the length is known."""
        if self.size is None:
            while self.more():
                self.data = b""
            self.size = self.file.tell() - len(self.inflater.unused_data) - self.start
        self.file.seek(self.start + self.size)


def read_archive(file: io.BufferedReader, wanted: Callable[[dict[str, str]], bool],
                 with_payload: bool) -> Iterator[tuple[dict[str, str], int | None, bytes | None]]:
    """Headers, payload length and payload of the wanted records of an archive of gzip members.
    The length is the one that the HTTP header states: a revisit has no payload of its own."""
    while file.peek(1):
        member = _Member(file)
        headers = parse_headers(member.head())
        if wanted(headers):
            size = len(member.head()) + 4
            while member.data.find(b"\r\n\r\n", size) < 0 and member.more():
                pass
            http, _, _ = member.data[size:].partition(b"\r\n\r\n")
            stated = parse_headers(http).get("content-length")
            payload = None
            if with_payload and headers.get("warc-type") != "revisit":
                block = member.whole()[size:size + int(headers["content-length"])]
                payload = block[len(http) + 4:] if http.startswith(b"HTTP/") else block
            yield headers, int(stated) if stated else None, payload
        member.pass_over()


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder, self.columns = folder, schema.names
        self.conditions: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes equality, membership and prefixes of header columns."""
        for condition in filters:
            if (isinstance(condition, (EqualTo, In, StringStartsWith))
                    and condition.attribute[0] in HEADERS):
                self.conditions.append(condition)
            else:
                yield condition

    def wanted(self, headers: dict[str, str]) -> bool:
        for condition in self.conditions:
            value = headers.get(HEADERS[condition.attribute[0]])
            if value is None:
                return False
            if isinstance(condition, StringStartsWith):
                if not value.startswith(condition.value):
                    return False
            elif value not in (condition.value if isinstance(condition, In)
                               else [condition.value]):
                return False
        return True

    def partitions(self) -> list[ArchiveFile]:
        system, path = storage(self.folder)
        found = system.get_file_info(fs.FileSelector(path, recursive=True))
        return [ArchiveFile(info.path) for info in sorted(found, key=lambda info: -(info.size or 0))
                if info.is_file and info.path.endswith(".warc.gz")
                and not info.base_name.startswith(("_", "."))]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if partition is None:  # an empty folder
            return
        system, _ = storage(self.folder)
        with io.BufferedReader(system.open_input_file(partition.path), 1 << 20) as file:
            for headers, length, payload in read_archive(file, self.wanted,
                                                         "payload" in self.columns):
                values = {name: headers.get(header) for name, header in HEADERS.items()}
                values |= {"payload_length": length, "payload": payload}
                yield tuple(values[name] for name in self.columns)


class WarcWriter(DataSourceArrowWriter):
    """Tasks write files under hidden names, which get their final names when all have ended; a
    task that is run again leaves nothing visible."""

    def __init__(self, folder: str, date: str):
        self.folder, self.date = folder, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        system, path = storage(self.folder)
        name, file = f"part-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            if file is None and batch.num_rows:
                system.create_dir(path, recursive=True)
                file = system.open_output_stream(f"{path}/.{name}", compression=None)
            columns = [batch.column(k) for k in ("record_id", "target_uri", "payload", "refers_to")]
            for row in zip(*columns):
                record_id, uri, payload, refers_to = (value.as_py() for value in row)
                file.write(gzip_member(record(record_id, uri, payload or b"", refers_to,
                                              self.date)))
        if file is None:
            return WrittenFiles([])
        file.close()
        return WrittenFiles([name])

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, path = storage(self.folder)
        system.create_dir(path, recursive=True)
        for name in (name for message in messages if message for name in message.names):
            system.move(f"{path}/.{name}", f"{path}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        system, path = storage(self.folder)
        for name in (name for message in messages if message for name in message.names):
            system.delete_file(f"{path}/.{name}")


class WarcSource(DataSource):
    """Options: ``path``, the folder; ``date``, the WARC-Date of written records."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are added to a folder: use mode('append'), or a new folder")
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        return WarcWriter(self.options["path"], self.options.get("date", now))


def register(spark: SparkSession) -> None:
    """Makes the format ``warc`` known to a session, and lets Spark push filters into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def mark_repeats(pages: DataFrame, key: str, payload: Column, min_bytes: int = 0) -> DataFrame:
    """``pages`` with the columns ``payload`` (binary; NULL is empty) and ``repeats``, which replace others
    of these names: the largest
    ``key`` among rows of equal payload, NULL on the rows that have it and on all payloads under
    ``min_bytes``.

    Payloads are compared by length and SHA-256.  Only digests that occur twice are joined back, a
    row for each, so the rows of a frequent payload can be split over tasks.
    """
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    marked = pages.withColumn("payload", body).withColumn(
        "__digest", F.when(F.octet_length("payload") >= min_bytes,
                           F.concat(F.sha2("payload", 256), F.octet_length("payload"))))
    keepers = (marked.groupBy("__digest").agg(F.max(key).alias("__kept"), F.count("*").alias("n"))
               .where("n > 1 AND __digest IS NOT NULL").drop("n"))
    joined = marked.join(keepers, "__digest", "left").drop("__digest")
    return joined.withColumn("repeats", F.when(F.col("__kept") != F.col(key), F.col("__kept"))).drop("__kept")
