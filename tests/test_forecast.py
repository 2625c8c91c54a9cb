"""Sensor forecasts: against a plain least-squares fit, and against what sensors really did next."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plcgrid.functions.columns import KEY
from plcgrid.operators.forecast import CAUTION, STEPS_BACK, sensor_forecast
from plcgrid.plans import queries
from plcgrid.plans.pipeline import valued_buckets
from plcgrid.session import use_utc
from plcgrid.sources.csv import read_parquet_table

from .conftest import data_dir

START = datetime(2026, 3, 14, 13)
DDL = ", ".join(f"{c} STRING" for c in KEY) + ", round_ts TIMESTAMP, avg_value INT"


def _forecasts(spark, series: dict[str | None, dict[int, int]]) -> dict[str | None, list]:
    """Forecasts by attribute, in time order, of invented series given as values by minute."""
    rows = [("S", "P", None, "I", name, START + timedelta(minutes=m), v) for name, values in series.items() for m, v in values.items()]
    found = {}
    for r in sensor_forecast(spark.createDataFrame(rows, DDL)).orderBy("reading_date").collect():
        found.setdefault(r.reading_attribute, []).append(r)
    return found


def _plain(values: list[int], ahead: int) -> float:
    """The same model by numpy, for a series without gaps."""
    y = np.array(values, float)
    now, before, later = y[STEPS_BACK:-ahead], y[: -ahead - STEPS_BACK], y[STEPS_BACK + ahead :]
    x, change, n = np.stack([now, now - before]), later - now, len(now)
    s = np.cov(x, bias=True)
    s[np.diag_indices(2)] *= 1 + CAUTION / n
    slopes = np.linalg.solve(s, ((x - x.mean(1, keepdims=True)) * (change - change.mean())).mean(1))
    last = np.array([y[-1], y[-1] - y[-1 - STEPS_BACK]])
    return y[-1] + change.mean() * n / (n + CAUTION) + slopes @ (last - x.mean(1))


def test_forecasts_equal_a_plain_fit(spark):
    rng = np.random.default_rng(5)
    series = {
        "noise": rng.integers(0, 100, 60).tolist(),
        "walk": np.cumsum(rng.integers(-3, 4, 200)).tolist(),
        None: [round(500 * math.sin(i / 6)) for i in range(90)],
    }
    found = _forecasts(spark, {name: dict(enumerate(values)) for name, values in series.items()})
    for name, values in series.items():
        assert [r.reading_date for r in found[name]] == [str(START + timedelta(minutes=len(values) + i)) for i in range(10)]
        for ahead, r in enumerate(found[name], 1):
            assert r.value == pytest.approx(_plain(values, ahead), abs=0.0051)
            assert r.learned_from == len(values) - STEPS_BACK - ahead and r.typical_error >= 0


def test_odd_series(spark):
    wave = {i: round(1000 * math.sin(i / 7)) for i in range(120)}
    years = 26 * 365 * 24 * 60
    found = _forecasts(
        spark,
        {
            "single": {0: 7},
            "two": {0: 7, 1: 9},
            "flat": dict.fromkeys(range(50), 4),
            "line": {i: 10 * i for i in range(50)},
            "spike": wave | {60: 2**31 - 1, 120: -(2**31)},
            "gap of years": {i - years: v for i, v in wave.items()} | wave,
            "thin": {i: v for i, v in wave.items() if i % 3 == 2},
        },
    )
    assert all(len(rows) == 10 for rows in found.values())
    assert {r.value for r in found["single"]} == {7.0} and {r.typical_error for r in found["single"]} == {None}
    assert {r.value for r in found["two"]} == {9.0}
    assert {(r.value, r.typical_error) for r in found["flat"]} == {(4.0, 0.0)}
    assert all(abs(r.value - 490 - 10 * i) < 5 for i, r in enumerate(found["line"], 1))
    for name in ("spike", "gap of years", "thin"):
        assert found[name][0].reading_date == str(START + timedelta(minutes=120)), name
        assert all(abs(r.value - 1000 * math.sin((119 + i) / 7)) < 150 for i, r in enumerate(found[name], 1)), name
    assert sensor_forecast(spark.createDataFrame([], DDL)).count() == 0


def test_held_out_minutes_are_forecast_better_than_by_the_last_value(spark):
    use_utc(spark)
    buckets = valued_buckets(read_parquet_table(spark, data_dir("sf0.01"), "readings"), 60)
    end = F.max("round_ts").over(Window.partitionBy(*KEY)) - F.expr("interval 10 minutes")
    buckets = buckets.withColumn("late", F.col("round_ts") > end)
    early = buckets.where("not late").drop("late")
    last = early.groupBy(*KEY).agg(F.max_by("avg_value", "round_ts").alias("last"))
    late = buckets.where("late").withColumn("reading_date", F.col("round_ts").cast("string")).join(last, [*KEY])
    both = late.join(sensor_forecast(early).where("learned_from >= 30"), [*KEY, "reading_date"])
    n, model, same = both.agg(F.count("value"), F.median(F.expr("abs(value - avg_value)")), F.median(F.expr("abs(last - avg_value)"))).first()
    assert n > 300 and model < 0.7 * same


def test_every_series_is_forecast(spark):
    for scale in ("sf0.001", "odd"):
        found = queries.sensor_forecast(spark, data_dir(scale))
        n_series = queries.series_value_range(spark, data_dir(scale)).count()
        assert 0 < found.count() <= 10 * n_series and found.where("value is null").count() == 0
