"""Forecasts of every sensor's next minutes, learned from its own regular series.

For each number of steps ahead, a series has a small linear model of its own:
how much the value will change, given where it stands and how it changed
lately. That follows sensors that swing, drift or return to a level. The models
are sums over the series, so all of them are fitted in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plcgrid.functions.columns import KEY, format_time, round_half_up
from plcgrid.operators.resample import line_value, series_segments

STEP_SECONDS = 60
STEPS_AHEAD = 10

# "Lately" is so many steps ago.
STEPS_BACK = 5

# Values so many interquartile ranges outside the quartiles are neither learned nor continued.
FAR_OUT = 3

# Pulls a model towards "no change" as much as so many more observations would.
# With 1, the last fifths of sample series were forecast best.
CAUTION = 1.0


def without_far_values(buckets: DataFrame) -> DataFrame:
    """``buckets`` without those far outside the quartiles of their series."""
    quartiles = F.percentile_approx("avg_value", [0.25, 0.75]).over(Window.partitionBy(*KEY))
    low, high = (F.col("_quartiles")[i].cast("long") for i in (0, 1))
    reach = FAR_OUT * F.greatest(high - low, F.lit(1))
    return buckets.withColumn("_quartiles", quartiles).where(F.col("avg_value").between(low - reach, high + reach)).drop("_quartiles")


def _ticks(buckets: DataFrame, step_seconds: int, longest: int) -> DataFrame:
    """KEY, ``t`` (epoch seconds) and ``now``: the regular series, with gaps of more than ``longest`` steps left open."""
    filled = F.col("n") <= longest
    ticks = series_segments(buckets, step_seconds).withColumn("n", F.when(filled, F.col("n")).otherwise(1))
    ticks = ticks.withColumn("i", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    value = line_value(F.col("v0"), F.col("v1"), F.col("i"), F.col("n"))
    return ticks.select(*KEY, (F.col("t1") - (F.col("n") - F.col("i")) * step_seconds).alias("t"), value.alias("now"))


def _slopes() -> tuple[Column, Column]:
    """What one unit of ``now`` and of ``trend`` adds to the coming change: ridge regression on two columns."""
    ridge = 1 + CAUTION / F.greatest("learned_from", F.lit(1))
    now, trend, both = F.col("now_now") * ridge, F.col("trend_trend") * ridge, F.col("now_trend")
    divisor = now * trend - both * both
    solved = lambda x: F.when(divisor > 0, x / divisor).otherwise(0.0)
    return (
        solved(F.col("now_change") * trend - F.col("trend_change") * both),
        solved(F.col("trend_change") * now - F.col("now_change") * both),
    )


def sensor_forecast(buckets: DataFrame, step_seconds: int = STEP_SECONDS, steps_ahead: int = STEPS_AHEAD) -> DataFrame:
    """The next ``steps_ahead`` values of every series, after its last bucket that isn't far out.

    Input: KEY, ``round_ts`` and ``avg_value`` in steps of ``step_seconds``, one
    row per series and bucket. Returns KEY, ``reading_date``, ``value``,
    ``typical_error`` (standard deviation of what the model misses in the series
    so far) and ``learned_from`` (moments it was fitted on). A series too short to
    learn from keeps its last value, with a null error. Rows are grouped by series
    once; a series has at most one row per step, however many readings it has.
    """
    series = Window.partitionBy(*KEY).orderBy("t")
    at = lambda steps: F.first("now").over(series.rangeBetween(steps * step_seconds, steps * step_seconds))
    ticks = _ticks(without_far_values(buckets), step_seconds, steps_ahead).select(
        *KEY, "t", "now", (F.col("now") - at(-STEPS_BACK)).alias("trend"), F.array(*[at(s) for s in range(1, steps_ahead + 1)]).alias("later")
    )
    moments = ticks.select(*KEY, "t", "now", "trend", F.posexplode("later").alias("ahead", "later"))
    known = F.col("later").isNotNull() & F.col("trend").isNotNull()
    now, trend, change = (F.when(known, x) for x in (F.col("now"), F.col("trend"), F.col("later") - F.col("now")))
    fitted = moments.groupBy(*KEY, "ahead").agg(
        F.max(F.struct("t", "now", "trend")).alias("last"),
        F.count(change).alias("learned_from"),
        *[F.avg(x).alias(name) for name, x in (("now_mean", now), ("trend_mean", trend), ("change_mean", change))],
        F.var_pop(now).alias("now_now"),
        F.var_pop(trend).alias("trend_trend"),
        F.var_pop(change).alias("change_change"),
        F.covar_pop(now, trend).alias("now_trend"),
        F.covar_pop(now, change).alias("now_change"),
        F.covar_pop(trend, change).alias("trend_change"),
    )
    by_now, by_trend = _slopes()
    fitted = fitted.withColumns({"a": by_now, "b": by_trend})
    a, b, n = F.col("a"), F.col("b"), F.col("learned_from")
    coming = (
        F.col("change_mean") * n / (n + CAUTION)
        + a * (F.col("last.now") - F.col("now_mean"))
        + b * F.coalesce(F.col("last.trend") - F.col("trend_mean"), F.lit(0.0))
    )
    missed = (
        F.col("change_change")
        - 2 * (a * F.col("now_change") + b * F.col("trend_change"))
        + a * a * F.col("now_now")
        + 2 * a * b * F.col("now_trend")
        + b * b * F.col("trend_trend")
    )
    return fitted.select(
        *KEY,
        format_time(F.timestamp_seconds(F.col("last.t") + (F.col("ahead") + 1) * step_seconds)).alias("reading_date"),
        round_half_up(F.col("last.now") + F.coalesce(coming, F.lit(0.0)), 2).alias("value"),
        F.when(n > 3, F.sqrt(F.greatest(missed, F.lit(0.0)) * n / (n - 3))).alias("typical_error"),
        "learned_from",
    )
