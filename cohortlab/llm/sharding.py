"""Global shuffle of a corpus into equal shards, in two passes.

The first pass scatters records over memory-sized buckets by a seeded hash.
The second shuffles each bucket in memory (Spark's ``shuffle`` function is a
Fisher-Yates shuffle) and writes it.  Buckets laid end to end are one random
order of the whole corpus, which is cut into shards whose row counts differ by
one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import whole_text

BUCKET_BYTES = 32 << 20


def shuffle_into_shards(
    records: DataFrame,
    shards: int,
    seed: int = 42,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """All rows and columns of ``records``, with ``shard`` and ``slot``.

    Shards are numbered from 0 and so are the slots of a shard, without gaps.
    The order depends on the seed and the records alone, not on how they were
    partitioned before, so a task that runs again gives the same rows.  Null
    ids and null texts are hashed like other values; rows that repeat both id
    and text meet in one bucket and each keep a slot.  Input columns named
    ``shard`` or ``slot`` are replaced.  No rows in, no rows out.
    """
    text = whole_text(text_column)
    total = records.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(text) + 64).alias("bytes")).first()
    buckets = max(1, -(-(total["bytes"] or 0) // bucket_bytes))
    order = F.xxhash64(F.lit(seed), F.col(id_column), F.crc32(text.cast("binary")))
    bucket = F.pmod(order, F.lit(buckets)).cast("int")

    # One row per bucket: its first position in the global order.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        records.groupBy(bucket.alias("bucket"))
        .count()
        .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )

    kept = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    scattered = (
        records.select(
            bucket.alias("bucket"), order.alias("order"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("record")
        )
        .repartitionById(buckets, F.col("bucket"))
        .sortWithinPartitions("bucket", "order", F.col(f"record.`{id_column}`"))
    )
    shuffled = (
        scattered.groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
    )
    position = F.col("start") + F.col("place")
    small, larger = divmod(total["rows"], shards)  # the first `larger` shards hold one row more
    edge = larger * (small + 1)
    return (
        shuffled.join(F.broadcast(starts) if buckets <= 100_000 else starts, "bucket")
        .select(position.alias("position"), "record")
        .select(
            "record.*",
            F.when(in_first_of(edge), F.floor(F.col("position") / (small + 1)))
            .otherwise(larger + F.floor((F.col("position") - edge) / max(small, 1)))
            .cast("int")
            .alias("shard"),
            F.when(in_first_of(edge), F.col("position") % (small + 1))
            .otherwise((F.col("position") - edge) % max(small, 1))
            .cast("long")
            .alias("slot"),
        )
    )


def in_first_of(edge: int):
    """Whether a position lies in the shards that hold one row more."""
    return F.col("position") < edge


def write_shards(records: DataFrame, folder: str, shards: int, **options) -> DataFrame:
    """Write ``shuffle_into_shards`` to one subfolder per shard and return the table read back."""
    placed = shuffle_into_shards(records, shards, **options)
    placed.write.partitionBy("shard").parquet(folder)
    return records.sparkSession.read.schema(placed.schema).parquet(folder)
