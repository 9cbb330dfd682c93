"""Expressions and helpers that several text operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_root

#: ASCII white space as a Java pattern: space, tab, line feed to carriage return.
SPACE = r"[\x20\x09-\x0D]"


def whole_text(column: str | Column = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def split_words(text: Column, between: str = SPACE + "+") -> Column:
    """Words between runs that match ``between``; a text without words gives an empty array."""

    def inner(parts: Column) -> Column:
        first = (F.get(parts, F.lit(0)) == "").cast("int")
        last = ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")
        return F.slice(parts, first + 1, F.size(parts) - first - last)

    return let(F.split(text, between), inner)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def new_folder(spark, what: str) -> str:
    """Path of a folder that doesn't exist yet, in the shared work folder."""
    return os.path.join(work_root(spark), "text", f"{what}-{uuid.uuid4().hex}")


def written(df: DataFrame, what: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    This cuts the lineage in a way that survives lost executors, and gives the
    planner the true size of the table for later joins.
    """
    spark = df.sparkSession
    path = new_folder(spark, what)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_key(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``key`` (id and text digest), ``text`` and ``row`` (all columns).

    Rows that repeat both id and text share a key and always get the same result.
    """
    return documents.select(
        F.struct(
            F.col(id_column).alias("id"), F.xxhash64(whole_text(text_column)).alias("digest")
        ).alias("key"),
        whole_text(text_column).alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
    )


def portions(texts: list[str], characters: int = 4 << 20) -> Iterator[list[str]]:
    """The texts in order, in lists of about so many characters."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= characters:
            yield some
            some, size = [], 0
    if some:
        yield some
