"""Centre deliveries against a plain Python reading of the same lines."""

import os
from collections import defaultdict

import pandas as pd
import pytest

from cohortlab.plans.centres import ingest_centre_files

LABELS = {x: f"BRCA_{x}" for x in ("LumA", "LumB", "Her2", "Basal", "Normal")}
MISSING = ("", "NA", "NaN")


def plain_cells(lines: pd.DataFrame) -> dict:
    """Mean value and label by centre, sample and symbol."""
    tables = defaultdict(list)
    for r in lines.sort_values("line_no").itertuples():
        line = r.line.removesuffix("\r")
        if line and not line.startswith("#"):
            tables[r.file_name].append(line.split("\t"))
    labels, cells = {}, defaultdict(list)
    for name, (header, *rows) in tables.items():
        centre = name.rsplit("_", 1)[0]
        for row in (dict(zip(header, r)) for r in rows if len(r) == len(header)):
            if name.endswith("_clinical.txt"):
                labels.setdefault((centre, row["PATIENT_ID"]), LABELS.get(row["CLAUDIN_SUBTYPE"]))
                continue
            symbol = row.pop("Hugo_Symbol")
            row.pop("Entrez_Gene_Id")
            try:
                values = {s: None if v in MISSING else float(v) for s, v in row.items()}
            except ValueError:
                continue
            for sample, value in values.items() if symbol not in MISSING else ():
                cells[centre, sample, symbol].append(value)
    out = {}
    for (centre, sample, symbol), values in cells.items():
        if label := labels.get((centre, sample)):
            there = [v for v in values if v is not None]
            out[centre, sample, symbol] = (label, sum(there) / len(there) if there else None)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cells_equal_the_plain_reading(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = plain_cells(pd.read_parquet(os.path.join(folder, "centre_lines.parquet")))
    found = ingest_centre_files(spark, folder).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        label, value = expected[r.centre, r.sample_id, r.feature]
        assert r.label == label and (r.value == value or abs(r.value - value) < 1e-9)


def test_faulty_lines_are_set_aside_with_a_reason(spark, tmp_path):
    # Lines made up for the test.
    matrix = ["Hugo_Symbol\tEntrez_Gene_Id\tP1\tP2\r", "A\t1\t2.5\tNA\r", "A\t1\t3.5\t\r", "B\t2\t1\r", "C\t3\tfailed\t1\r", "\t4\t1\t1\r", "\r"]
    clinical = ["#x\ty", "CLAUDIN_SUBTYPE\tPATIENT_ID", "LumA\tP1", "Basal\tP1", "NC\tP2", ""]
    rows = [("c_expression.tsv", i, x) for i, x in enumerate(matrix)] + [("c_clinical.txt", i, x) for i, x in enumerate(clinical)]
    pd.DataFrame(rows, columns=["file_name", "line_no", "line"]).to_parquet(tmp_path / "centre_lines.parquet")
    out = ingest_centre_files(spark, str(tmp_path))
    assert [tuple(r) for r in out.collect()] == [("c", "P1", "A", "BRCA_LumA", 3.0)]
    work = os.path.dirname(os.path.dirname(out.inputFiles()[0]))
    faulty = {(r.line_no, r.reason) for r in spark.read.parquet(f"{work}/quarantine").collect()}
    assert faulty == {(3, "field count differs from the header"), (4, "a value is not a number")}
    assert [tuple(r) for r in spark.read.parquet(f"{work}/samples").collect()] == [("c", 2, 1, 1)]
