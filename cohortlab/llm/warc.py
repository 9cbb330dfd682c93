"""WARC archives as a Spark data source.

Reading plans one partition per archive file, checks pushed-down predicates on
a record's headers before its payload, and neither decodes nor returns payloads
that the schema leaves out.  Writing puts one gzip member per record into one
archive per task; archives count once the job has committed their list.
"""

from __future__ import annotations

import gzip
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)

from .common import written

LIST = "_archives.json"
SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)
#: Columns and the WARC headers that hold them.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
#: Payloads shorter than this are stored again rather than referred to.
LEAST_SHARED_BYTES = 100


def plain_scheme(path: str) -> str:
    """The path with the object store's scheme as Arrow knows it, where Hadoop has names of its own."""
    return "s3://" + path.partition("://")[2] if path.startswith(("s3a://", "s3n://")) else path


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    path = plain_scheme(path)
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    name: str


def _head(stream) -> list[str]:
    """Lines up to the next empty one."""
    lines = []
    while line := stream.readline().rstrip(b"\r\n"):
        lines.append(line.decode("utf-8", "replace"))
    return lines


def _fields(lines: list[str]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _skip(stream, size: int) -> None:
    while size > 0 and (got := len(stream.read(min(size, 1 << 20)))):
        size -= got


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.wanted = path, columns, []

    def pushFilters(self, filters) -> Iterator:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(f, (EqualTo, EqualNullSafe, In, StringStartsWith)):
                self.wanted.append((column, f))
            else:
                yield f

    def accepts(self, row: dict) -> bool:
        for column, f in self.wanted:
            value = row[column]
            if isinstance(f, In):
                passed = value is not None and value in f.value
            elif isinstance(f, StringStartsWith):
                passed = value is not None and value.startswith(f.value)
            else:
                passed = value == f.value and (value is not None or isinstance(f, EqualNullSafe))
            if not passed:
                return False
        return True

    def partitions(self) -> list[Archive]:
        """Files in the committed list, or all archives of a folder without one, or the one file."""
        files, path = open_folder(self.path)
        if files.get_file_info(path).type == fs.FileType.File:
            return [Archive(path)]
        listed = posixpath.join(path, LIST)
        if files.get_file_info(listed).type == fs.FileType.File:
            with files.open_input_stream(listed) as f:
                return [Archive(posixpath.join(path, n)) for n in json.loads(f.read())]
        found = files.get_file_info(fs.FileSelector(path, recursive=True))
        return [Archive(i.path) for i in found if i.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: Archive) -> Iterator[tuple]:
        files, _ = open_folder(self.path)
        with files.open_input_stream(partition.path, compression=None, buffer_size=1 << 20) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            while version := stream.readline():
                if not version.startswith(b"WARC/"):
                    continue  # the empty lines between records
                head = _fields(_head(stream))
                left = int(head.get("content-length") or 0)
                row = {c: head.get(h) for c, h in HEADERS.items()}
                if not self.accepts(row):
                    _skip(stream, left)
                    continue
                if head.get("content-type", "").startswith("application/http"):
                    block = stream.read(left) if "payload" in self.columns or left < 1 << 16 else stream.read(1 << 16)
                    _skip(stream, left - len(block))
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = _fields(http.decode("utf-8", "replace").split("\r\n")).get("content-length")
                    row["payload_length"] = int(length) if length and length.isdigit() else left - len(http) - 4
                else:
                    row["payload_length"], payload = left, None
                    if "payload" in self.columns:
                        payload = stream.read(left)
                    else:
                        _skip(stream, left)
                row["payload"] = None if row["record_type"] == "revisit" else payload
                yield tuple(row.get(c) for c in self.columns)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, path = open_folder(self.path)
        files.create_dir(path, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(posixpath.join(path, name), compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    out.write(_record({c: batch.column(c)[i].as_py() for c in batch.schema.names}))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        files, path = open_folder(self.path)
        files.create_dir(path, recursive=True)
        with files.open_output_stream(posixpath.join(path, LIST)) as out:
            out.write(json.dumps(sorted(m.name for m in messages if m)).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Archives of a failed job stay unlisted, and so unread."""


def _record(row: dict) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP headers only."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    lines = ["WARC/1.1"]
    for column, name in (
        ("record_type", "WARC-Type"),
        ("record_id", "WARC-Record-ID"),
        ("target_uri", "WARC-Target-URI"),
        ("date", "WARC-Date"),
        ("refers_to", "WARC-Refers-To"),
        ("payload_digest", "WARC-Payload-Digest"),
    ):
        if row[column] is not None:
            lines.append(f"{name}: {' '.join(row[column].split())}")
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(level=4, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``, after registering this class."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark) -> None:
    """Make the format known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_archives(spark, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of the archives under ``path``; leave out ``payload`` to skip payloads."""
    register(spark)
    reader = spark.read.format("warc")
    if columns:
        types = dict(c.split() for c in SCHEMA.split(", "))
        reader = reader.schema(", ".join(f"{c} {types[c]}" for c in columns))
    return reader.load(path)


def write_archives(
    pages: DataFrame,
    path: str,
    date: str,
    id_column: str = "page_id",
    uri_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one record per page, storing a payload once.

    Of pages with the same payload of ``LEAST_SHARED_BYTES`` or more, the one
    with the smallest id holds it (all of them, if the id repeats) and the
    others refer to that one.  Null payloads are empty, null addresses left
    out.  Record ids are ``<urn:record:ID>``; a null id gives an empty ID and
    never holds a payload for others.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.encode(F.col(payload_column), "UTF-8"), F.lit(b""))
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(uri_column).alias("target_uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    first = written(
        rows.where(F.length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and first is not null")
        .select("digest", "first"),
        "shared-payloads",
    )
    name = lambda c: F.concat(F.lit("<urn:record:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    (
        rows.join(first, "digest", "left")
        .select(
            F.when(again, "revisit").otherwise("response").alias("record_type"),
            name("id").alias("record_id"),
            "target_uri",
            F.lit(date).alias("date"),
            F.when(again, name("first")).alias("refers_to"),
            F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
            F.length("payload").cast("long").alias("payload_length"),
            F.when(~again, F.col("payload")).alias("payload"),
        )
        .write.format("warc")
        .mode("append")
        .save(path)
    )
