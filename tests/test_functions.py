import math

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.barcodes import is_primary_tumour, subject_id
from cohortlab.functions.labels import event_flag, harmonise, looks_noncoding
from cohortlab.functions.stats import chi2_log10_sf, chi2_log_sf_scalar, chi2_sf


@pytest.mark.parametrize(
    "x, df, q",
    [(3.841459, 1, 0.05), (9.487729, 4, 0.05), (460.0, 4, 2.991446e-98), (6.771014, 2, 0.033860), (1.822757, 1, 0.176985)],
)
def test_chi2_tail_known_values(spark, x, df, q):
    row = spark.range(1).select(chi2_sf(F.lit(x), F.lit(df)).alias("q"), chi2_log10_sf(F.lit(x), F.lit(df)).alias("l")).first()
    # Expected values are quoted to six significant digits.
    assert row.q == pytest.approx(q, rel=2e-5)
    assert 10 ** row.l == pytest.approx(q, rel=2e-5)
    assert math.exp(chi2_log_sf_scalar(x, df)) == pytest.approx(row.q, rel=1e-9)


def test_chi2_tail_keeps_digits_beyond_underflow(spark):
    row = spark.range(1).select(chi2_log10_sf(F.lit(5000.0), F.lit(4)).alias("l")).first()
    assert row.l == pytest.approx(chi2_log_sf_scalar(5000.0, 4) / math.log(10), rel=1e-9)
    assert row.l < -1000


def test_barcode_rules(spark):
    rows = [("T-A-1-01A",), ("T-A-1-11A",), ("T-A-1",), ("T-A-1-01",), ("T-A-1-1",), (None,)]
    out = spark.createDataFrame(rows, "b string").select(
        "b", subject_id("b").alias("s"), is_primary_tumour("b").alias("p")
    ).collect()
    got = {r.b: (r.s, r.p) for r in out}
    assert got["T-A-1-01A"] == ("T-A-1", True)
    assert got["T-A-1-11A"] == ("T-A-1", False)
    assert got["T-A-1"] == ("T-A-1", False)
    assert got["T-A-1-01"] == ("T-A-1", True)
    assert got["T-A-1-1"] == ("T-A-1", False)
    assert got[None] == (None, False)


def test_label_and_event_codes(spark):
    rows = [("LumA", "0:LIVING"), ("claudin-low", "1:DECEASED"), ("NC", None), (None, "1:DECEASED"), ("luma", "0:LIVING")]
    out = spark.createDataFrame(rows, "s string, st string").select(
        harmonise("s").alias("l"), event_flag("st").alias("e")
    ).collect()
    assert [r.l for r in out] == ["BRCA_LumA", None, None, None, None]
    assert [r.e for r in out] == [0, 1, None, 1, 0]


def test_noncoding_rule(spark):
    names = ["LINC01234", "AL078582.2", "AC1", "Y_RNA", "MIR21", "HOTAIR-AS1", "GATA3-DT", "SFRP1", "ESR1", "linc1"]
    out = spark.createDataFrame([(n,) for n in names], "n string").select("n", looks_noncoding("n").alias("x")).collect()
    flags = {r.n: r.x for r in out}
    assert [n for n in names if flags[n]] == ["LINC01234", "AL078582.2", "AC1", "Y_RNA", "MIR21", "HOTAIR-AS1", "GATA3-DT", "SFRP1"]
