"""Files of study folders and of the shared work folder, on any Hadoop file system.

Paths may be local folders or URIs of a distributed store (``hdfs://``,
``s3a://``).  Existence checks go through the file system that the
session's Hadoop configuration assigns to the path; small records and file
listings go through Spark's own readers and writers, so nothing here
touches the driver's local disk unless the path is local.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def is_uri(path: str) -> bool:
    return "://" in path


def absolute(path: str) -> str:
    """A stable spelling of ``path``: URIs as given, local paths made absolute."""
    return path if is_uri(path) else os.path.abspath(path)


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text record; it appears complete or not at all.

    The bytes go to a temporary name that is then renamed, so a reader that
    finds ``path`` finds the whole record.
    """
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, True)
    if not fs.rename(tmp, p):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def has_text(spark: SparkSession, path: str) -> bool:
    return exists(spark, path)


def files_digest(spark: SparkSession, paths: list[str]) -> int:
    """Order-free digest of the data files under ``paths`` (name, size, modification time).

    The listing is one Spark scan of file metadata only (file contents are
    not read), so it runs the same on a local folder and on a distributed store.
    """
    if not paths:
        return 0
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    )
    row = listing.agg(F.bit_xor("h").alias("d")).first()
    return int(row.d or 0)
