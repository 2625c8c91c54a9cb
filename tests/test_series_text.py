"""One text stands for a series: tags share it exactly when their five parts are equal."""

from __future__ import annotations

from pyspark.sql import functions as F

from plcgrid.functions.columns import INPUT_TYPES, KEY, has_type, series_text, with_series_parts, with_tag_parts
from plcgrid.operators.readings import series_bucket_sums

# Made-up tags with the delimiters and gaps that damaged exports have.
TAGS = ("A.P1.S_I_T", "A_P1.S.I.T_Max", "A.P1.S.I", "A.P1.S.I.", "A.P1.S.I..x", "A..S.I1", "..._", "", ".", "I", "A.I", "ÅSV.P.S.D1_", "a.b.c.i.d", "a.b.c.Q.I", "_a_b_I2", None)


def test_series_text_gives_the_parts_back(spark):
    tags = spark.createDataFrame([(t,) for t in TAGS], "name STRING")
    expected = {r.name: tuple(r[c] for c in KEY) for r in with_tag_parts(tags).collect()}
    found = with_series_parts(tags.select("name", series_text("name").alias("series"), has_type("name").alias("typed"))).collect()
    typed = {r.name: tuple(r[c] for c in KEY) for r in found if r.typed}
    assert typed == {t: parts for t, parts in expected.items() if parts[3] in INPUT_TYPES}


def test_tags_of_a_series_are_summed_at_once(spark):
    time = "15-Mar-2026 1:00:0{}.000 AM"
    rows = [("A.P1.S_I_T", time.format(1), "3.9"), ("A_P1.S.I.T_Max", time.format(4), "5"), ("A.P1.S.I.T", "not a time", "7"), ("A.P1.S.Q.T", time.format(1), "8")]
    sums = series_bucket_sums(spark.createDataFrame(rows, "name STRING, time STRING, value STRING"), "drop")
    assert [(r.series, r.value_sum, r.value_count) for r in sums.collect()] == [("A.P1.S.I.T", 8, 2)]
    assert sums.where(F.col("round_ts").isNull()).count() == 0
