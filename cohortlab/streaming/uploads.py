"""Scoring uploaded profiles as they arrive, with Structured Streaming.

An upload is a file of gene columns sent under an ``upload_id``; only its
first data row counts and columns outside the panel are ignored.  Files can
be sent again under the same id, and rows can arrive out of time order, so
a per-upload state keeps the *earliest* delivery seen so far and emits the
profile whenever that delivery changes.  A ``foreachBatch`` sink checks the
panel, standardises with the stored training scaling, scores with the
stored model and writes each micro-batch's results under its batch id, so a
restart from the checkpoint neither skips nor re-scores a batch.  The final
answer per upload is its latest written result.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..sources.storage import exists

PROFILE_SCHEMA = "upload_id bigint, received_at timestamp, names array<string>, vals array<double>, blanks array<string>"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SCHEMA = "received_at timestamp, names array<string>, vals array<double>, blanks array<string>"


def earliest_delivery(key, batches, state):
    """Keep the earliest delivery of an upload; emit its panel values when it changes.

    Rows carry ``column_name`` null for columns outside the panel: they still
    date the delivery but add no value.  Columns with a value travel as
    ``names``/``vals`` and present columns with an empty value as ``blanks``,
    so no array leaving Python holds a null element.
    """
    frames = [b for b in batches if not b.empty]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True)
    first = pd.Timestamp(rows["received_at"].min())
    if state.exists:
        cur_at, cur_names, cur_vals, cur_blanks = state.get
        cur_at = pd.Timestamp(cur_at)
        if cur_at.tzinfo is None and first.tzinfo is not None:
            cur_at = cur_at.tz_localize(first.tzinfo)
        elif cur_at.tzinfo is not None and first.tzinfo is None:
            cur_at = cur_at.tz_localize(None)
    else:
        cur_at, cur_names, cur_vals, cur_blanks = None, [], [], []
    if cur_at is not None and first > cur_at:
        return
    merged = {}
    if cur_at is not None and first == cur_at:
        merged = dict(zip(cur_names, cur_vals))
        merged.update((n, None) for n in cur_blanks or [])
    chosen = rows[rows["received_at"] == first]
    for n, v in zip(chosen["column_name"], chosen["value"]):
        if n is not None and not (isinstance(n, float) and np.isnan(n)):
            merged.setdefault(n, None if pd.isna(v) else float(v))
    names = [n for n, v in merged.items() if v is not None]
    vals = [merged[n] for n in names]
    blanks = [n for n, v in merged.items() if v is None]
    state.update((first.to_pydatetime(), names, vals, blanks))
    yield pd.DataFrame(
        {"upload_id": [key[0]], "received_at": [first], "names": [names], "vals": [vals], "blanks": [blanks]}
    )


def profile_stream(uploads: DataFrame, panel: list[str]) -> DataFrame:
    """Earliest-delivery profiles of a stream of upload rows (first data row, panel columns only)."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    in_panel = F.col("column_name").isin(panel) if panel else F.lit(False)
    rows = uploads.where(F.col("row_no") == 0).select(
        "upload_id",
        "received_at",
        F.when(in_panel, F.col("column_name")).alias("column_name"),
        F.when(in_panel, F.col("value").cast("double")).alias("value"),
    )
    profiles = rows.groupBy("upload_id").applyInPandasWithState(
        earliest_delivery, PROFILE_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    # ``names`` becomes every present panel column; ``measured`` maps the ones with a value.
    return profiles.select(
        "upload_id",
        "received_at",
        F.concat("names", "blanks").alias("names"),
        F.map_from_arrays("names", "vals").alias("measured"),
    )


def check_panel(profiles: DataFrame, panel: list[str]) -> DataFrame:
    """Per profile: number of panel features missing, the first five in panel order, accepted flag."""
    panel_arr = F.array(*[F.lit(p) for p in panel]) if panel else F.array().cast("array<string>")
    missing = F.array_except(panel_arr, F.coalesce(F.col("names"), F.array().cast("array<string>")))
    return (
        profiles.withColumn("_missing", missing)
        .withColumn("n_missing", F.size("_missing").cast("int"))
        .withColumn("first_missing", F.slice("_missing", 1, 5))
        .withColumn("accepted", F.col("n_missing") == 0)
        .drop("_missing")
    )


def panel_values(panel: list[str]) -> F.Column:
    """The profile's values in panel order (null where absent)."""
    m = F.col("measured")
    return F.array(*[F.try_element_at(m, F.lit(p)) for p in panel]).cast("array<double>") if panel else F.array().cast("array<double>")


def run_stream(
    spark: SparkSession,
    source: DataFrame,
    out_dir: str,
    panel: list[str],
    score: Callable[[DataFrame], DataFrame],
    explain: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Run the stream until the available input is processed.

    ``score`` adds ``predicted`` and ``probability`` to rows with ``values``;
    ``explain`` (optional) returns ``upload_id, rank, feature, shap`` rows.
    """
    # Per-upload state is kept for good (a re-send may come at any time), so it
    # lives in RocksDB, off the executors' heaps, unless the session chose a store.
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STORE)
    profiles = profile_stream(source, panel)

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = check_panel(batch, panel).withColumn("values", panel_values(panel)).persist()
        accepted = checked.where("accepted")
        scored = score(accepted).select("upload_id", "received_at", "predicted", "probability")
        results = checked.select("upload_id", "received_at", "accepted", "n_missing", "first_missing").join(
            scored, ["upload_id", "received_at"], "left"
        )
        results.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(out_dir, "results", f"batch={batch_id}")
        )
        checked.where(~F.col("accepted")).select("upload_id", "received_at", "n_missing", "first_missing").write.mode(
            "overwrite"
        ).parquet(os.path.join(out_dir, "rejected", f"batch={batch_id}"))
        if explain is not None:
            local = explain(scored.join(accepted.select("upload_id", "received_at", "values"), ["upload_id", "received_at"]))
            local.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
                os.path.join(out_dir, "local", f"batch={batch_id}")
            )
        checked.unpersist()

    query = (
        profiles.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest(spark: SparkSession, path: str, key: list[str]) -> DataFrame | None:
    """Rows of the newest batch per key from a batch-partitioned result folder."""
    if not exists(spark, path):
        return None
    df = spark.read.parquet(path)
    w = Window.partitionBy(*key)
    return df.withColumn("_last", F.max("batch").over(w)).where(F.col("batch") == F.col("_last")).drop("_last")
