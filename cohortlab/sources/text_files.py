"""Separated text files on any Hadoop file system, read line by line and by byte range.

A matrix can have more columns than CSV readers allow, so lines are read as text,
and a matrix becomes one row per cell.  Files may be compressed; a folder counts as one
file whose parts follow each other by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .delimited import NUMBER, csv_fields

Writer = Callable[[str, DataFrame], DataFrame]


def numbered_lines(spark: SparkSession, path: str, write: Writer, name: str, comment: str | None = None) -> DataFrame:
    """``line_no`` (from 0, in file order) and ``line`` of every line that isn't empty or a comment.

    The lines of a byte range are numbered within it first.  ``write`` writes a
    named table and reads it back, which fixes those numbers; the ranges' own
    places follow from one row per range.
    """
    line = F.regexp_replace("value", "\r$", "")
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        line.alias("line"),
    )
    lines = write(f"{name}-lines", raw)
    ranges = lines.groupBy("file", "start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("file", "start")) - F.col("n") - F.col("first")
    placed = lines.join(F.broadcast(ranges.select("file", "start", before.alias("shift"))), ["file", "start"])
    kept = F.col("line") != "" if comment is None else (F.col("line") != "") & ~F.startswith("line", F.lit(comment))
    return placed.where(kept).select((F.col("at") + F.col("shift")).alias("line_no"), "line")


def fields_of(line: Column, separator: str) -> Column:
    """Fields of a line; the slower search for quotes is made only where there are any."""
    return F.when(F.contains(line, F.lit('"')), csv_fields(line, separator)).otherwise(F.split(line, separator))


def _header(lines: DataFrame, separator: str) -> DataFrame:
    """The first line with its ``fields``."""
    first = lines.agg(F.min_by("line", "line_no").alias("line"), F.min("line_no").alias("first"))
    return first.select("first", fields_of(F.col("line"), separator).alias("fields"))


def text_table(lines: DataFrame, separator: str = "\t", numeric: bool = False, text_columns: tuple[str, ...] = ()) -> DataFrame:
    """A table of few columns: ``line_no`` and a text column per header field, null where empty.

    Of equal names the first counts.  With ``numeric``, columns other than
    ``text_columns`` become double if all their values are numbers.
    """
    header = _header(lines, separator).first()
    if header.first is None:
        raise ValueError("a text table needs a header")
    fields = F.col("fields")
    names = {name: i for i, name in reversed(list(enumerate(header.fields)))}
    columns = {c: F.nullif(F.get(fields, F.lit(names[c])), F.lit("")) for c in sorted(names, key=names.get)}
    rows = lines.where(F.col("line_no") > header.first).select("line_no", fields_of(F.col("line"), separator).alias("fields"))
    table = rows.select("line_no", *[value.alias(c) for c, value in columns.items()])
    if not numeric:
        return table
    quoted = {c: F.col(f"`{c}`") for c in columns}
    found = table.agg(*[F.bool_and(v.rlike(NUMBER)).alias(str(names[c])) for c, v in quoted.items()]).first()
    whole = {c for c in columns if found[str(names[c])] and c not in text_columns}
    return table.select("line_no", *[v.cast("double").alias(c) if c in whole else v for c, v in quoted.items()])


def matrix_cells(lines: DataFrame, annotations: int, separator: str = "\t") -> DataFrame:
    """Cells of a wide matrix: ``row_no``, ``annotations`` (an array), ``column_no``, ``column`` and ``value``.

    The first ``annotations`` fields of a line describe its row.  Rows and columns
    count from 0; repeated names stay apart.  Empty and missing fields, and those
    that aren't numbers, are null.
    """
    header = _header(lines, separator)
    columns = header.select(F.posexplode("fields").alias("place", "column")).where(F.col("place") >= annotations)
    data = lines.join(F.broadcast(header.select("first")), F.col("line_no") > F.col("first"))
    rows = data.select((F.col("line_no") - F.col("first") - 1).alias("row_no"), fields_of(F.col("line"), separator).alias("fields"))
    described = F.transform(F.slice("fields", 1, annotations), lambda a: F.nullif(a, F.lit("")))
    cells = rows.select("row_no", described.alias("annotations"), "fields").select(
        "row_no", "annotations", F.posexplode("fields").alias("place", "text")
    )
    # The header is one line, however many lines follow it.
    return cells.join(F.broadcast(columns), "place").select(
        "row_no", "annotations", (F.col("place") - annotations).alias("column_no"), "column", F.col("text").try_cast("double").alias("value"),
    )
