"""Sensors on different controllers whose values rose and fell alike.

A shape is an hour of a series, one value a minute. Comparing every two shapes
of an hour would take too long for a plant with many sensors. Shapes are
therefore first dealt into buckets by the sides of random planes on which they
lie: shapes that are alike share most sides. Only shapes that share a bucket
are compared, by their exact correlation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plcgrid.functions.columns import KEY, round_half_up
from plcgrid.operators.resample import series_segments, tick_value

MINUTES = 60

# A shape gets so many buckets, each from the sides of so many planes. Two shapes
# with a correlation of 0.95 share the side of a plane with a probability of 0.9,
# and at least one bucket with 0.995.
BANDS = 16
PLANES = 12


def hourly_shapes(buckets: DataFrame, min_observed: int = 30) -> DataFrame:
    """``hour_ts`` and the 60 values of every series in hours that it covers in full.

    Input are bucket means at a step of one minute. Hours with fewer than
    ``min_observed`` of them are left out, so the inside of a long gap can't be
    part of a shape: of each gap, only the first and last hour are filled.
    """
    segments = series_segments(buckets, 60)
    n = F.col("n")
    edges = F.concat(F.sequence(F.lit(1).cast("long"), F.lit(MINUTES).cast("long")), F.sequence(n - MINUTES + 1, n))
    ticks = segments.withColumn("i", F.explode(F.when(n > 2 * MINUTES, edges).otherwise(F.sequence(F.lit(1).cast("long"), n))))
    at = F.col("t1") - (n - F.col("i")) * 60
    rows = ticks.select(*KEY, (at - at % 3600).alias("hour"), at.alias("at"), round_half_up(tick_value(), 2).alias("value"), (F.col("i") == n).alias("seen"))
    hours = rows.groupBy(*KEY, "hour").agg(
        F.sort_array(F.collect_list(F.struct("at", "value"))).alias("points"), F.count_if("seen").alias("observed")
    )
    full = hours.where((F.size("points") == MINUTES) & (F.col("observed") >= min_observed))
    return full.select(*KEY, F.timestamp_seconds("hour").alias("hour_ts"), F.col("points.value").alias("shape"))


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    planes = np.random.default_rng(1).normal(size=(MINUTES, BANDS * PLANES))
    for batch in batches:
        shapes = batch["shape"].flatten().to_numpy(zero_copy_only=False).reshape(-1, MINUTES)
        away = shapes - shapes.mean(axis=1, keepdims=True)
        away /= np.linalg.norm(away, axis=1, keepdims=True)
        sides = (away @ planes > 0).reshape(-1, BANDS, PLANES)
        places = (sides @ (1 << np.arange(PLANES))).astype(np.int32)
        lists = lambda x: pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
        yield pa.record_batch([batch["sensor"], batch["hour_ts"], lists(away), lists(places)], ["sensor", "hour_ts", "shape", "places"])


def alike_sensors(buckets: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Pairs of series on different controllers with a correlation of at least ``threshold`` within an hour.

    Input are bucket means at a step of one minute. A pair that meets in
    several buckets is compared in the first one only. At a threshold of 0.95,
    one pair in 200 is missed at most on average, and fewer above it; lower
    thresholds miss more. Series that keep one value are like none.
    """
    shapes = hourly_shapes(buckets).where(F.array_min("shape") < F.array_max("shape"))
    key = ", ".join(f"{c}: string" for c in KEY)
    dealt = shapes.select(F.struct(*KEY).alias("sensor"), "hour_ts", "shape").mapInArrow(
        _dealt, f"sensor struct<{key}>, hour_ts timestamp, shape array<double>, places array<int>"
    )
    rows = dealt.select("*", F.posexplode("places").alias("band", "place"))
    side = lambda name: rows.select("hour_ts", "band", "place", *[F.col(c).alias(f"{c}_{name}") for c in ("sensor", "shape", "places")])
    same = lambda part: F.col(f"sensor_a.{part}").eqNullSafe(F.col(f"sensor_b.{part}"))
    first = F.array_position(F.zip_with("places_a", "places_b", lambda a, b: a == b), True) == F.col("band") + 1
    pairs = side("a").join(side("b"), ["hour_ts", "band", "place"])
    pairs = pairs.where((F.col("sensor_a") < F.col("sensor_b")) & ~(same("site_name") & same("plc_name")) & first)
    product = F.aggregate(F.zip_with("shape_a", "shape_b", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    return pairs.withColumn("correlation", product).where(F.col("correlation") >= threshold).select(
        *[F.col(f"sensor_{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in KEY], "hour_ts", "correlation"
    )
