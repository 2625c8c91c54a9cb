"""Laws of the resampled series, checked on the given tables and on invented rows."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from plcgrid.functions.columns import KEY
from plcgrid.operators import readings, reports, resample
from plcgrid.plans import queries

from .conftest import data_dir


def test_grid_size_and_observed_means(spark):
    folder = data_dir("sf0.001")
    buckets = queries.bucket_int_mean(spark, folder)
    series = queries.resample_series(spark, folder)
    extent = reports.series_extent(buckets)
    per_series = series.groupBy(*KEY).agg(
        F.count("*").alias("rows"), F.countDistinct("reading_date").alias("distinct_ticks")
    )
    joined = extent.join(per_series, [extent[k].eqNullSafe(per_series[k]) for k in KEY], "full_outer")
    bad = joined.where(
        F.col("ticks").isNull() | F.col("rows").isNull() | (F.col("ticks") != F.col("rows"))
        | (F.col("rows") != F.col("distinct_ticks"))
    )
    assert bad.count() == 0
    observed = buckets.select(*KEY, F.date_format("round_ts", "yyyy-MM-dd HH:mm:ss").alias("reading_date"), "avg_value")
    cond = [observed[k].eqNullSafe(series[k]) for k in KEY] + [observed.reading_date == series.reading_date]
    matched = observed.join(series, cond, "left")
    assert matched.where(series.value.isNull() | (series.value != observed.avg_value.cast("double"))).count() == 0


def test_filled_values_lie_between_neighbours(spark):
    folder = data_dir("sf0.001")
    buckets = queries.bucket_int_mean(spark, folder)
    filled = resample.expand_segments(resample.series_segments(buckets)).withColumn("v", resample.tick_value())
    lo = F.least("v0", "v1").cast("double")
    hi = F.greatest("v0", "v1").cast("double")
    assert filled.where((F.col("v") < lo) | (F.col("v") > hi)).count() == 0


def test_input_order_and_partitioning_do_not_matter(spark):
    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/readings.parquet")
    a = queries.resample_series(spark, folder)
    shuffled = raw.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    from plcgrid.plans.pipeline import resample_readings

    b = resample_readings(shuffled, "drop")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _brute_force(points, step):
    """Pandas statement of the grid for one series: points are (epoch second, int value)."""
    df = pd.DataFrame(points, columns=["t", "v"])
    df["b"] = df.t - df.t % step
    # Integer mean truncated toward zero, like the job's integer division.
    means = df.groupby("b").v.apply(lambda s: int(abs(s.sum()) // len(s)) * (1 if s.sum() >= 0 else -1))
    ticks = {}
    items = sorted(means.items())
    t_prev, v_prev = items[0]
    for t1, v1 in items:
        n = max((t1 - t_prev) // step, 1)
        for i in range(1, n + 1):
            ticks[t1 - (n - i) * step] = v_prev + ((v1 - v_prev) * i) / n
        t_prev, v_prev = t1, v1
    return ticks


def test_against_brute_force_on_random_series(spark):
    # Invented readings: random times, values and gaps for a few series.
    rng = random.Random(11)
    base = dt.datetime(2026, 3, 14, 21, 30, 0)
    rows, truth = [], {}
    for s in range(5):
        tag = f"S.P{s}.U_I_A"
        points = []
        for _ in range(rng.randint(1, 40)):
            sec = rng.randint(0, 900)
            v = rng.randint(-500, 500)
            points.append((sec, v))
            t = base + dt.timedelta(seconds=sec, milliseconds=rng.randint(0, 999))
            h12 = t.hour % 12 or 12
            text = f"{t:%d-%b-%Y} {h12}:{t:%M:%S}.{t.microsecond // 1000:03d} {'AM' if t.hour < 12 else 'PM'}"
            rows.append((tag, text, str(v)))
        epoch0 = int(base.replace(tzinfo=dt.timezone.utc).timestamp())
        truth[f"P{s}"] = _brute_force([(epoch0 + sec, v) for sec, v in points], 5)
    raw = spark.createDataFrame(rows, "name STRING, time STRING, value STRING")
    got = resample.resample_series(readings.kept_readings(raw, "error"))
    for r in got.collect():
        epoch = int(dt.datetime.strptime(r.reading_date, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp())
        expected = truth[r.plc_name].pop(epoch)
        assert abs(r.value - expected) <= 0.005 + 1e-9
    assert all(not t for t in truth.values())
