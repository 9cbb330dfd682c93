"""Delimited text files, held as a table of lines, read into fields by column name.

Lines are split in Spark rather than by a CSV reader, because a matrix can have
more columns than such readers allow, and each file has a header of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING = ("", "NA", "NaN")
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def split_lines(lines: DataFrame, separator: str = "\t", comment: str = "#") -> DataFrame:
    """Data lines of every file with their ``fields`` and the file's ``header``.

    ``lines`` has ``file_name``, ``line_no`` and ``line``.  A trailing carriage
    return isn't data; empty lines and comment lines are skipped, and the first
    line left is the header.
    """
    clean = F.regexp_replace("line", "\r$", "")
    data = lines.select("file_name", "line_no", clean.alias("line")).where(
        (F.col("line") != "") & ~F.startswith("line", F.lit(comment))
    )
    headers = data.groupBy("file_name").agg(F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("first"))
    return (
        data.join(headers, "file_name")
        .where(F.col("line_no") > F.col("first"))
        .select("file_name", "line_no", F.split("line", separator).alias("fields"), F.split("header", separator).alias("header"))
    )


#: A field and the separator before it; quotes may enclose separators, and doubled quotes stand for one.
QUOTED_FIELD = r'{0}("[^"]*+(?:""[^"]*+)*+"|[^{0}"]*+)'


def csv_fields(line: Column, separator: str = ",") -> Column:
    """Fields of a line of separated text; null where quotes are out of place."""
    led = F.concat(F.lit(separator), line)
    found = F.regexp_extract_all(led, F.lit(QUOTED_FIELD.format(separator)), F.lit(1))
    whole = F.length(F.array_join(found, "")) + F.size(found) == F.length(led)
    bare = F.transform(
        found,
        lambda f: F.when(F.startswith(f, F.lit('"')), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    return F.when(whole, bare)


def split_csv(lines: DataFrame) -> DataFrame:
    """Data lines of comma-separated files with ``fields``, the file's ``header`` and its ``fault``, if any.

    ``lines`` has ``file_name``, ``line_no`` and ``line``; the first line of a
    file is its header.  A file without data lines gives no row.
    """
    headers = lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("first_line"), F.min("line_no").alias("first"))
    fields = lines.join(headers, "file_name").where(F.col("line_no") > F.col("first")).select(
        "file_name", "line_no", csv_fields(F.col("line")).alias("fields"), csv_fields(F.col("first_line")).alias("header")
    )
    fault = F.when(F.col("fields").isNull(), "quotes out of place").otherwise(fault_of())
    return fields.withColumn("fault", fault)


def present(value: Column) -> Column:
    """The text, or null where it stands for a missing value."""
    return F.when(~value.isin(*MISSING), value)


def field(name: str) -> Column:
    """Text of the named column; null where it is missing or the file lacks the column."""
    return present(F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1))


def fault_of(text_columns: list[str] | None = None) -> Column:
    """Why a line can't be used, or null.

    With ``text_columns``, every other column must hold a number or be missing.
    """
    fault = F.when(F.size("fields") != F.size("header"), "field count differs from the header")
    if text_columns is None:
        return fault
    wrong = F.exists(
        F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value")),
        lambda f: ~f["name"].isin(*text_columns) & ~f["value"].isin(*MISSING) & ~f["value"].rlike(NUMBER),
    )
    return fault.when(wrong, "a value is not a number")
