"""Prepared tables and profiles in CSV lines (all content is made up for the test)."""

import os

import numpy as np
import pandas as pd
import pytest

from cohortlab.plans.deliveries import named_fields, reduce_prepared_table, score_profile_files
from cohortlab.plans.study import StudyParams, use_params
from cohortlab.sources.delimited import csv_fields

PARAMS = StudyParams(gbt_rounds=3, gbt_depth=2, fit_partitions=2)
GENES = ["FOSX", "fosx", "FOXS2", "NOISE", "CONST"]


def test_fields_of_csv_lines(spark):
    lines = {'a,"b,c",': ["a", "b,c", ""], '"say ""x""",1': ['say "x"', "1"], "": [""], ",": ["", ""], '"a"b,c': None, 'a,"b': None}
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line: r.f for r in rows.select("line", csv_fields(rows.line).alias("f")).collect()} == lines


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path, rng = str(tmp_path_factory.mktemp("deliveries")), np.random.default_rng(2)
    columns = ["patient_id", "subtype", "OS", "age.demographic", "notes", *GENES]
    other = columns[::-1]
    rows = []
    for i in range(90):
        k = i % 3
        values = [f"{5 + 2 * k + rng.normal(0, 0.3):.3f}", f"{9 - 2 * k + rng.normal(0, 0.3):.3f}", f"{k + rng.normal(0, 0.2):.3f}", f"{rng.normal(5, 1):.3f}", "1.0"]
        rows.append(dict(zip(columns, [f"P{i}", f"T{k}", "1", "50", '"left, then right"' if i else "7", *values])))
    line = lambda row, order: ",".join(row[c] for c in order)
    lines = [("a.csv", ",".join(columns)), *[("a.csv", line(r, columns)) for r in rows[:50]]]
    lines += [("a.csv", "P200,T0,1"), ("a.csv", line(rows[0] | {"patient_id": "P201", "subtype": ""}, columns))]
    lines += [("b.csv", ",".join(other)), ("b.csv", line(rows[0] | {"subtype": "T2"}, other)), *[("b.csv", line(r, other)) for r in rows[50:]]]
    table = pd.DataFrame([(f, i, x) for i, (f, x) in enumerate(lines)], columns=["file_name", "line_no", "line"])
    table.to_parquet(os.path.join(path, "prepared_lines.parquet"))
    header = lambda names: ",".join([*names, "patient_ref"])
    of = lambda i, names: ",".join([*(rows[i][g] for g in names), f"P{i}"])
    files = {
        "good.csv": [header(GENES), of(4, GENES), of(5, GENES)],
        "turned.csv": [header(GENES[::-1]), of(5, GENES[::-1])],
        "guest.csv": [header(GENES), of(6, GENES).replace("P6", "GUEST")],
        "lacking.csv": [header(GENES[2:]), of(7, GENES[2:])],
        "empty.csv": [header(GENES)],
        "repeated.csv": [header([*GENES, GENES[0]]), of(8, [*GENES, "CONST"])],  # the first column of a name counts
    }
    profiles = [(f, x) for f, part in files.items() for x in part]
    table = pd.DataFrame([(f, i, x) for i, (f, x) in enumerate(profiles)], columns=["file_name", "line_no", "line"])
    table.to_parquet(os.path.join(path, "profile_lines.parquet"))
    use_params(path, PARAMS)
    return path


def test_reduced_table(spark, folder):
    found = reduce_prepared_table(spark, folder).toPandas()
    assert set(found.feature) == {"FOSX", "fosx", "FOXS2"} and sorted(set(found["rank"])) == [1, 2, 3]
    assert len(found) == 3 * 90 and found.patient_id.nunique() == 90
    assert found.drop_duplicates("patient_id").split.value_counts().to_dict() == {"train": 72, "test": 18}
    assert set(found[found.patient_id == "P0"].subtype) == {"T0"}  # the first of the patient's lines


def test_first_of_repeated_columns_counts(spark):
    lines = spark.createDataFrame([(["a", "b", "a"], ["1", "2", "3"]), (["a", "b"], ["4", ""])], "header array<string>, fields array<string>")
    found = [(r.column, r.text) for r in named_fields(lines).collect()]
    assert found == [("a", "1"), ("b", "2"), ("a", "4"), ("b", None)]


def test_written_tables(spark, folder, tmp_path):
    from cohortlab.plans.deliveries import Output, reduce_table

    out = Output(spark, "reduced")
    reduce_table(spark.read.parquet(os.path.join(folder, "prepared_lines.parquet")), out, PARAMS)
    assert [r.reason for r in spark.read.parquet(f"{out.path}/quarantine").collect()] == ["field count differs from the header"]
    parts = [spark.read.option("header", True).csv(f"{out.path}/{p}") for p in ("train", "test")]
    assert [p.count() for p in parts] == [72, 18]
    assert parts[0].columns[:5] == ["patient_id", "subtype", "OS", "age.demographic", "notes"] and len(parts[0].columns) == 8
    assert {r.notes for r in parts[0].union(parts[1]).select("notes").distinct().collect()} == {"left, then right", "7"}
    assert {r.feature for r in spark.read.parquet(f"{out.path}/tests").collect()} == {"FOSX", "fosx", "FOXS2", "NOISE"}


def test_scored_profiles(spark, folder):
    found = {r.file_name: r for r in score_profile_files(spark, folder).collect()}
    assert {f: (r.accepted, r.n_missing, r.known_label) for f, r in found.items()} == {
        "good.csv": (True, 0, "T1"),
        "turned.csv": (True, 0, "T2"),
        "guest.csv": (True, 0, None),
        "lacking.csv": (False, 2, "T1"),
        "empty.csv": (False, 0, None),
        "repeated.csv": (True, 0, "T2"),
    }
    assert found["good.csv"].agrees and found["turned.csv"].agrees and found["repeated.csv"].agrees and found["guest.csv"].predicted == "T0"
    assert all(found[f][c] is None for f in ("lacking.csv", "empty.csv") for c in ("predicted", "probability", "agrees"))
