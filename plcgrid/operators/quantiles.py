"""Quantiles of sensor values from small summaries that can be stored and merged.

A summary is a KLL sketch: it holds a bounded number of the values, whatever
their count, and merging any number of them keeps the error of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plcgrid.functions.columns import KEY, floor_time
from plcgrid.operators.readings import kept_readings

# Size of a sketch; the rank of a quantile is off by less than 0.3 % with a probability of 99 %.
SKETCH_SIZE = 1024

SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def hourly_summaries(raw: DataFrame) -> DataFrame:
    """One summary of the whole-number values per series and clock hour: KEY, ``hour``, ``readings``, ``sketch``.

    Values that overflow are left out, repeated readings count. Sketches are
    built before the shuffle, so a busy sensor sends one for each task.
    """
    kept = kept_readings(raw, "drop").where("value_int IS NOT NULL")
    return kept.groupBy(*KEY, floor_time("reading_date", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_bigint(F.col("value_int").cast("long"), SKETCH_SIZE).alias("sketch")
    )


def daily_quantiles(summaries: DataFrame) -> DataFrame:
    """Readings and quantiles per series and day from :func:`hourly_summaries` alone."""
    days = summaries.groupBy(*KEY, F.to_date("hour").alias("day")).agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_bigint("sketch").alias("sketch")
    )
    values = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int").alias(name) for name, share in SHARES.items()]
    return days.select(*KEY, "day", "readings", *values)
