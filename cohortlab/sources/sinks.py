"""Writers for exchanged tables, and a read-back check of what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header and no index; replaces what a previous run wrote.

    Columns may have names that differ in case only.
    """
    conf, key = df.sparkSession.conf, "spark.sql.caseSensitive"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        df.write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", '""').csv(path)
    finally:
        conf.set(key, before)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by :func:`write_csv` back with its schema."""
    return spark.read.option("header", True).option("nullValue", "").schema(schema).csv(path)


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: counts of both sides and whether they hold the same multiset of rows.

    Each row is rendered and hashed twice, and the hashes of a side are added up:
    the sums, 128 bits in all, don't depend on the order of rows but on how often
    each occurs.  So no row is shuffled.
    """

    def summed(df: DataFrame, rows: str) -> DataFrame:
        # Nulls are left out of the rendered row, which separates them from values.
        text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in a.columns]))
        hashes = df.select(*[F.xxhash64(F.lit(i), text).cast("decimal(20,0)").alias(f"h{i}") for i in range(2)])
        return hashes.agg(F.count(F.lit(1)).alias(rows), F.struct(F.sum("h0"), F.sum("h1")).alias(f"{rows}_sums"))

    both = summed(a, "rows_written").crossJoin(summed(b, "rows_read"))
    same = (F.col("rows_written") == F.col("rows_read")) & F.col("rows_written_sums").eqNullSafe(F.col("rows_read_sums"))
    return both.select("rows_written", "rows_read", same.alias("same"))
