"""Physical plans of the heavy operators: scans pruned and filtered, cells read once."""

import contextlib
import io
import os
import re

from cohortlab.operators import cohort as C
from cohortlab.operators import selection as SEL
from cohortlab.operators.external import collapsed_cells


def plan_of(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scans(plan, name):
    return [line for line in plan.splitlines() if line.startswith("Location:") and name in line]


def read_schemas(plan):
    return [line for line in plan.splitlines() if line.startswith("ReadSchema:")]


def test_sample_filter_reads_only_run_columns(spark, sf001):
    m = spark.read.parquet(os.path.join(sf001, "expr_matrix.parquet"))
    plan = plan_of(C.filter_sample_type(C.sample_runs(m)))
    assert read_schemas(plan) == ["ReadSchema: struct<sample_barcode:string,sample_pos:bigint>"]


def test_probe_collapse_pushes_the_symbol_filter(spark, sf001):
    probes = spark.read.parquet(os.path.join(sf001, "ext_probes.parquet"))
    plan = plan_of(collapsed_cells(probes))
    assert any("IsNotNull(Hugo_Symbol)" in line for line in plan.splitlines() if line.startswith("PushedFilters:"))
    assert all("Entrez_Gene_Id" not in s and "probe_pos" not in s for s in read_schemas(plan))


def test_rank_test_reads_and_shuffles_cells_once(spark, tmp_path):
    rows = [(f"s{i}", f"g{j}", float((i * 7 + j * 3) % 5) if (i + j) % 11 else None) for i in range(40) for j in range(6)]
    cells_path = str(tmp_path / "cells")
    spark.createDataFrame(rows, "subject_id string, feature string, value double").write.parquet(cells_path)
    cells = spark.read.parquet(cells_path)
    labels = spark.createDataFrame([(f"s{i}", "ABC"[i % 3]) for i in range(40)], "subject_id string, label string")
    out = SEL.kruskal_wallis(cells, labels, 3)
    out.collect()
    plan = plan_of(out)
    assert "isFinalPlan=true" in plan
    assert len(scans(plan, "cells")) == 1
    # The plan text lists the final and the initial plan; compare distinct shuffle keys.
    keys = {
        tuple(re.sub(r"#\d+", "", c).strip() for c in m.group(1).split(","))
        for m in re.finditer(r"^Arguments: hashpartitioning\((.*), \d+\)", plan, re.M)
    }
    assert keys == {("feature",)}


def test_feature_naming_scans_the_matrix_once(spark, sf001):
    from cohortlab.operators.matrix import feature_names

    m = spark.read.parquet(os.path.join(sf001, "expr_matrix.parquet"))
    fm = spark.read.parquet(os.path.join(sf001, "feature_map.parquet"))
    out = feature_names(m, fm)
    out.collect()
    # One scan node each for the matrix and the map in the final plan tree.
    final = plan_of(out).split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 2
