import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortlab.plans.scoring import upload_source
from cohortlab.streaming.uploads import latest, run_stream

PANEL = ["G1", "G2", "G3"]


def deliver(spark, landing, name, rows):
    """Write one delivered file of upload rows (made up for the test) into the landing folder."""
    cols = list(zip(*rows))
    table = pa.table({
        "upload_id": pa.array(cols[0], pa.int64()),
        "row_no": pa.array(cols[1], pa.int32()),
        "received_at": pa.array(cols[2], pa.timestamp("us", tz="UTC")),
        "file_name": pa.array(cols[3], pa.string()),
        "column_name": pa.array(cols[4], pa.string()),
        "value": pa.array(cols[5], pa.float64()),
    })
    pq.write_table(table, os.path.join(landing, f"{name}.parquet"))


def at(h):
    return dt.datetime(2026, 3, 1, h, 0, 0, tzinfo=dt.timezone.utc)


def score(rows):
    """A stand-in model: class A when the first panel value is positive."""
    first = F.col("values")[0]
    return rows.withColumn("predicted", F.when(first > 0, "A").otherwise("B")).withColumn(
        "probability", F.when(first > 0, F.array(F.lit(0.8), F.lit(0.2))).otherwise(F.array(F.lit(0.4), F.lit(0.6)))
    )


def test_stream_keeps_earliest_delivery_and_restarts_without_rescoring(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    os.makedirs(landing)
    deliver(spark, landing, "f1", [
        # upload 1: complete first row; its second row and the extra column are ignored
        (1, 0, at(10), "u1.csv", "G1", 1.5), (1, 0, at(10), "u1.csv", "G2", 0.1), (1, 0, at(10), "u1.csv", "G3", 0.2),
        (1, 0, at(10), "u1.csv", "patient_ref", None), (1, 1, at(10), "u1.csv", "G1", -9.0),
        # upload 2: lacks G1 and G3, and names one gene with different case
        (2, 0, at(11), "u2.csv", "G2", 0.3), (2, 0, at(11), "u2.csv", "g1", 1.0),
        # upload 3: complete, delivered at 12:00
        (3, 0, at(12), "u3.csv", "G1", 2.0), (3, 0, at(12), "u3.csv", "G2", 0.0), (3, 0, at(12), "u3.csv", "G3", 0.0),
        # upload 5: every panel column present, one of them empty
        (5, 0, at(12), "u5.csv", "G1", 0.5), (5, 0, at(12), "u5.csv", "G2", None), (5, 0, at(12), "u5.csv", "G3", 0.1),
    ])
    run_stream(spark, upload_source(spark, landing), out, PANEL, score)
    first = {r.upload_id: r for r in latest(spark, os.path.join(out, "results"), ["upload_id"]).collect()}
    assert first[1].accepted and first[1].predicted == "A"
    assert not first[2].accepted and first[2].n_missing == 2 and first[2].first_missing == ["G1", "G3"]
    assert first[2].predicted is None
    assert first[3].predicted == "A"
    assert first[5].accepted and first[5].n_missing == 0 and first[5].predicted == "A"

    deliver(spark, landing, "f2", [
        # upload 1 sent again later: counts once, nothing changes
        (1, 0, at(15), "u1.csv", "G1", -1.0), (1, 0, at(15), "u1.csv", "G2", 0.0), (1, 0, at(15), "u1.csv", "G3", 0.0),
        # upload 3 arrives late with an earlier timestamp: the earlier delivery is the one that counts
        (3, 0, at(9), "u3.csv", "G1", -2.0), (3, 0, at(9), "u3.csv", "G2", 0.0), (3, 0, at(9), "u3.csv", "G3", 0.0),
        # a new upload
        (4, 0, at(13), "u4.csv", "G1", -0.5), (4, 0, at(13), "u4.csv", "G2", 0.5), (4, 0, at(13), "u4.csv", "G3", 0.5),
    ])
    run_stream(spark, upload_source(spark, landing), out, PANEL, score)
    all_rows = spark.read.parquet(os.path.join(out, "results"))
    per_upload = {r.upload_id: r.n for r in all_rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_upload == {1: 1, 2: 1, 3: 2, 4: 1, 5: 1}
    final = {r.upload_id: r for r in latest(spark, os.path.join(out, "results"), ["upload_id"]).collect()}
    assert final[3].predicted == "B" and final[3].received_at.replace(tzinfo=None) == at(9).replace(tzinfo=None)
    assert final[4].predicted == "B" and abs(sum(final[4].probability) - 1.0) < 1e-12
    assert final[1].received_at.replace(tzinfo=None) == at(10).replace(tzinfo=None)
    rejected = spark.read.parquet(os.path.join(out, "rejected")).select("upload_id").distinct().collect()
    assert [r.upload_id for r in rejected] == [2]
    # The per-upload state lives in RocksDB; the offset log records the store of the stream.
    with open(os.path.join(out, "checkpoint", "offsets", "0")) as fh:
        assert "RocksDBStateStoreProvider" in fh.read()
