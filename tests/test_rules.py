"""Edge cases of each parsing, bucketing, averaging, filling and join rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from plcgrid.functions.columns import floor_time, is_numeric_text, parse_reading_time, split_tag_columns, truncate_to_int
from plcgrid.operators import readings, resample
from plcgrid.operators.quality import reading_quarantine

RAW = "name STRING, time STRING, value STRING"


def one_col(spark, values, name="c", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("07-Apr-2017 12:00:02.999 AM", dt.datetime(2017, 4, 7, 0, 0, 2)),
        ("07-Apr-2017 1:00:02.000 PM", dt.datetime(2017, 4, 7, 13, 0, 2)),
        ("07-apr-2017 01:00:02.000 pm", dt.datetime(2017, 4, 7, 13, 0, 2)),
        ("14-Mar-2026 12:59:59.999 PM", dt.datetime(2026, 3, 14, 12, 59, 59)),
        ("14-Mar-2026 1:00:02.999 PM", dt.datetime(2026, 3, 14, 13, 0, 2)),
        ("7-Apr-2017 1:00:02.000 PM", None),
        ("07-Apr-2017 13:00:02.000 PM", None),
        ("07-Apr-2017 0:00:02.000 AM", None),
        ("07-Apr-2017 1:00:02 PM", None),
        ("07-Apr-2017  1:00:02.000 PM", None),
        ("07-Apr-02017 1:00:02.000 PM", None),
        ("2017-04-07T13:00:02", None),
        ("1491570002000", None),
        ("time", None),
        (None, None),
    ],
)
def test_parse_reading_time(spark, text, expected):
    got = one_col(spark, [text]).select(parse_reading_time("c").alias("t")).first().t
    assert got == expected


@pytest.mark.parametrize(
    "tag, parts",
    [
        ("S.P.U_I_Oil_Temp", ("S", "P", "U", "I", "Oil")),
        ("S.P.U_I", ("S", "P", "U", "I", None)),
        ("S.P.U_I_", ("S", "P", "U", "I", None)),
        ("S.P.U_I__x", ("S", "P", "U", "I", "")),
        ("S..U_I_A", ("S", "", "U", "I", "A")),
        ("", ("", None, None, None, None)),
        ("._.", (None, None, None, None, None)),
        (None, (None, None, None, None, None)),
        (" ÅSV.plc1.Hyd_i_Temp ", (" ÅSV", "plc1", "Hyd", "i", "Temp ")),
        ("_A.B", ("", "A", "B", None, None)),
    ],
)
def test_split_tag(spark, tag, parts):
    row = one_col(spark, [tag]).select(*split_tag_columns("c")).first()
    assert tuple(row) == parts


def test_floor_time(spark):
    base = dt.datetime(2017, 4, 7, 0, 0, 0)
    seconds = [0, 2, 4, 5, 59]
    df = spark.createDataFrame([(base + dt.timedelta(seconds=s),) for s in seconds], "t timestamp")
    got = [r.f.second for r in df.select(floor_time("t", 5).alias("f")).collect()]
    assert got == [0, 0, 0, 5, 55]


@pytest.mark.parametrize(
    "text, kept, as_int",
    [
        ("12.7", True, 12),
        ("-12.7", True, -12),
        ("+5", True, 5),
        ("-0.9", True, 0),
        ("007", True, 7),
        ("2147483647", True, 2147483647),
        ("-2147483648", True, -2147483648),
        ("2147483648", True, None),
        ("9999999999", True, None),
        ("1e3", False, None),
        (".5", False, None),
        ("5.", False, None),
        ("true", False, None),
        (" 5", False, None),
        ("5\n", False, None),
        ("１２", False, None),
        ("1,000", False, None),
        ("NaN", False, None),
        ("", False, None),
        (None, False, None),
    ],
)
def test_numeric_and_truncate(spark, text, kept, as_int):
    row = one_col(spark, [text]).select(is_numeric_text("c").alias("k"), truncate_to_int("c").alias("i")).first()
    assert row.k is kept
    if kept:
        assert row.i == as_int


def test_input_types_are_exact(spark):
    parsed = spark.createDataFrame(
        [(t,) for t in ["I", "I1", "I2", "I3", "D1", "i", "I4", "D2", "Q", "O", "M", "", " I", None]],
        "reading_type string",
    )
    kept = [r.reading_type for r in readings.filter_reading_types(parsed).collect()]
    assert sorted(kept) == ["D1", "I", "I1", "I2", "I3"]


def _kept(spark, rows):
    raw = spark.createDataFrame(rows, RAW)
    return readings.kept_readings(raw, "error")


def test_int_mean_truncates_and_does_not_wrap(spark):
    t = "07-Apr-2017 12:00:01.000 AM"
    rows = [
        ("S.P.U_I_A", t, "10"), ("S.P.U_I_A", t, "13"),
        ("S.P.U_I_B", t, "-1"), ("S.P.U_I_B", t, "-2"),
        ("S.P.U_I_C", t, "2147483647"), ("S.P.U_I_C", t, "2147483647"),
        ("S.P.U_I_D", t, "2147483648"),
    ]
    means = {r.reading_attribute: r.avg_value for r in resample.bucket_int_mean(_kept(spark, rows)).collect()}
    assert means == {"A": 11, "B": -1, "C": 2147483647, "D": 0}


def test_bucket_values_sorted_with_repeats_and_empty(spark):
    t = "07-Apr-2017 12:00:01.000 AM"
    rows = [("S.P.U_I_A", t, "3"), ("S.P.U_I_A", t, "1"), ("S.P.U_I_A", t, "3"), ("S.P.U_I_B", t, "9999999999")]
    lists = {r.reading_attribute: r["values"] for r in resample.bucket_values(_kept(spark, rows)).collect()}
    assert lists == {"A": [1, 3, 3], "B": []}


def _series(spark, points, step=5):
    """points: (second offset, value text) of one series."""
    base = dt.datetime(2017, 4, 7, 0, 0, 0)
    rows = []
    for sec, v in points:
        t = base + dt.timedelta(seconds=sec)
        hour12 = t.hour % 12 or 12
        text = f"{t:%d-%b-%Y} {hour12}:{t:%M:%S}.000 {'AM' if t.hour < 12 else 'PM'}"
        rows.append(("S.P.U_I_A", text, v))
    return resample.resample_series(_kept(spark, rows), step)


def test_single_bucket_emits_itself(spark):
    rows = _series(spark, [(3, "42")]).collect()
    assert [(r.reading_date, r.value) for r in rows] == [("2017-04-07 00:00:00", 42.0)]


def test_gap_is_filled_linearly(spark):
    rows = sorted((r.reading_date, r.value) for r in _series(spark, [(0, "0"), (30, "6")]).collect())
    assert [v for _, v in rows] == [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0]


def test_rounding_is_half_away_from_zero(spark):
    rows = sorted((r.reading_date, r.value) for r in _series(spark, [(0, "0"), (200, "23")]).collect())
    assert rows[1] == ("2017-04-07 00:00:05", 0.58)
    neg = sorted((r.reading_date, r.value) for r in _series(spark, [(0, "0"), (200, "-23")]).collect())
    assert neg[1] == ("2017-04-07 00:00:05", -0.58)


def test_long_gap_spans_several_chunks(spark):
    # Ten thousand ticks: more than two chunks of the gap expansion.
    gap = 5 * 10_000
    out = _series(spark, [(0, "0"), (gap, "10000")])
    stats = out.agg(F.count("*").alias("n"), F.countDistinct("reading_date").alias("d"), F.sum("value").alias("s")).first()
    assert stats.n == 10_001 and stats.d == 10_001
    assert stats.s == pytest.approx(sum(range(10_001)))


def test_minute_step(spark):
    rows = sorted((r.reading_date, r.value) for r in _series(spark, [(5, "1"), (185, "4")], step=60).collect())
    assert rows == [
        ("2017-04-07 00:00:00", 1.0),
        ("2017-04-07 00:01:00", 2.0),
        ("2017-04-07 00:02:00", 3.0),
        ("2017-04-07 00:03:00", 4.0),
    ]


INVALID = [
    ("null_name", (None, "07-Apr-2017 12:00:01.000 AM", "1")),
    ("null_time", ("S.P.U_Q_A", None, "1")),
    ("bad_time", ("S.P.U_Q_A", "time", "value")),
    ("null_value", ("S.X.U_Q_A", "07-Apr-2017 12:00:01.000 AM", None)),
]


@pytest.mark.parametrize("reason, bad", INVALID)
def test_strict_mode_fails_even_for_filtered_rows(spark, reason, bad):
    # The bad row has a status type (Q), so the type rule would drop it.
    good = ("S.P.U_I_A", "07-Apr-2017 12:00:01.000 AM", "5")
    raw = spark.createDataFrame([good, bad], RAW)
    metadata = spark.createDataFrame([("m", "v", "s", "d")], "machine_type STRING, machine_vendor STRING, machine_serial_number STRING, machine_production_date STRING")
    mapping = spark.createDataFrame([("m", "P")], "machine_type STRING, plc_name STRING")
    from plcgrid.plans.pipeline import sensor_pipeline

    with pytest.raises(PySparkException) as err:
        sensor_pipeline(raw, metadata, mapping, on_invalid="error").collect()
    assert reason in str(err.value)
    dropped = sensor_pipeline(raw, metadata, mapping, on_invalid="drop").collect()
    assert len(dropped) == 1


def test_quarantine_reasons_and_law(spark):
    good = ("S.P.U_I_A", "07-Apr-2017 12:00:01.000 AM", "5")
    rows = [good] + [b for _, b in INVALID] + [(None, None, None), ("name", "time", "value")]
    raw = spark.createDataFrame(rows, RAW)
    reasons = sorted(r.reason for r in reading_quarantine(raw).collect())
    assert reasons == sorted(["null_name", "null_time", "bad_time", "null_value", "null_name", "bad_time"])
    assert reading_quarantine(raw).count() + readings.parse_readings(raw, "drop").count() == raw.count()


def test_conform_schema(spark):
    df = spark.createDataFrame([(1, "t", "v", 9)], "name INT, time STRING, value STRING, extra INT")
    out = readings.conform_schema(df, readings.READINGS_DDL)
    assert out.columns == ["name", "time", "value", "extra"]
    assert dict(out.dtypes)["name"] == "string"
    with pytest.raises(ValueError):
        readings.conform_schema(df.drop("value"), readings.READINGS_DDL)
    with pytest.raises(ValueError):
        readings.conform_schema(df.withColumnRenamed("name", "Name"), readings.READINGS_DDL)


def test_series_value_range_takes_earliest_extremes(spark):
    from plcgrid.operators.reports import series_value_range

    base = dt.datetime(2017, 4, 7, 0, 0, 0)
    rows = [
        ("S", "P", "U", "I", "A", base + dt.timedelta(seconds=s), v)
        for s, v in [(0, 5), (5, 1), (10, 5), (15, 1), (20, -2147483648), (25, 2147483647)]
    ]
    buckets = spark.createDataFrame(
        rows,
        "site_name STRING, plc_name STRING, sub_system_name STRING, reading_type STRING, "
        "reading_attribute STRING, round_ts TIMESTAMP, avg_value INT",
    )
    got = series_value_range(buckets.where(F.col("avg_value").between(-10, 10))).first()
    assert (got.min_value, got.min_at, got.max_value, got.max_at, got.buckets) == (
        1, base + dt.timedelta(seconds=5), 5, base, 4
    )
    wide = series_value_range(buckets).first()
    assert (wide.min_value, wide.max_value) == (-2147483648, 2147483647)
