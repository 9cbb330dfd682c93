"""The shared work folder, versions of its stage tables, and columns found by name."""

from types import SimpleNamespace

import pytest

from cohortlab.plans import study
from cohortlab.session import work_root
from cohortlab.sources.readers import LABEL_KEY_CANDIDATES, SAMPLE_KEY_CANDIDATES, SAMPLE_KEY_PATTERN, resolve_column


def session(master):
    """Stands in for a session without spark.checkpoint.dir, whose settings can't be changed."""
    context = SimpleNamespace(master=master, applicationId=f"app-{master}", getCheckpointDir=lambda: "set")
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)


def test_only_local_sessions_get_a_folder_of_their_own():
    local = session("local[2]")
    assert work_root(local) == work_root(local)
    with pytest.raises(RuntimeError, match="shared folder"):
        work_root(session("spark://host"))


def test_tables_of_older_stage_versions_are_not_read(spark, sf001, monkeypatch):
    before = study.Study(spark, sf001).workspace
    monkeypatch.setattr(study, "STAGE_VERSION", study.STAGE_VERSION + 1)
    assert study.Study(spark, sf001).workspace != before


@pytest.mark.parametrize(
    ("columns", "found"),
    [
        (["x_sample", "sampleID", "sample"], "sample"),
        (["case_id", "My_Sample", "sample_2"], "My_Sample"),
        (["idea", "Case_ID", "b_id"], "Case_ID"),
    ],
)
def test_sample_key_is_a_listed_name_then_a_sample_then_an_id(columns, found):
    assert resolve_column(columns, SAMPLE_KEY_CANDIDATES, SAMPLE_KEY_PATTERN) == found


def test_missing_key_column_is_an_error():
    with pytest.raises(ValueError, match="none of"):
        resolve_column(["subject", "my_id"], LABEL_KEY_CANDIDATES)
