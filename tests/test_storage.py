import json
import os

from cohortlab.operators.models import FittedModel
from cohortlab.sources.storage import exists, files_digest, has_text, is_dir, read_text, write_text
from cohortlab.sources.tables import fingerprint


def test_records_round_trip_through_uris(spark, tmp_path):
    # A file:// URI goes through the same Hadoop file system calls as hdfs:// or s3a://.
    uri = "file://" + str(tmp_path / "work" / "counts.json")
    assert not has_text(spark, uri)
    write_text(spark, uri, json.dumps({"n": 3, "names": ["a", "b"]}))
    assert has_text(spark, uri) and not is_dir(spark, uri)
    assert json.loads(read_text(spark, uri)) == {"n": 3, "names": ["a", "b"]}
    write_text(spark, uri, json.dumps({"n": 4}))
    assert json.loads(read_text(spark, uri)) == {"n": 4}


def test_fingerprint_follows_the_input_files(spark, tmp_path):
    folder = str(tmp_path / "study")
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(os.path.join(folder, "clinical.parquet"))
    first = fingerprint(spark, folder, ("clinical",))
    assert first == fingerprint(spark, folder, ("clinical",))
    spark.createDataFrame([(2, "b")], "k int, v string").write.mode("append").parquet(os.path.join(folder, "clinical.parquet"))
    assert fingerprint(spark, folder, ("clinical",)) != first
    assert files_digest(spark, [os.path.join(folder, "clinical.parquet")]) != 0
    assert exists(spark, os.path.join(folder, "clinical.parquet")) and not exists(spark, os.path.join(folder, "labels.parquet"))


def test_constant_model_saves_and_loads_through_a_uri(spark, tmp_path):
    uri = "file://" + str(tmp_path / "bundle" / "model")
    model = FittedModel("majority_baseline", ["x", "y"], 0, [], [0.0, 1.0])
    assert not FittedModel.saved(spark, uri)
    model.save(uri)
    assert FittedModel.saved(spark, uri)
    again = FittedModel.load(uri)
    assert again.kind == "majority_baseline" and again.labels == ["x", "y"] and again.constant == [0.0, 1.0]
