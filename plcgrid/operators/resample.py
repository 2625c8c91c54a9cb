"""Resampling: integer bucket means, previous points and linear gap filling.

Plan shape of :func:`resample_series` (two shuffles, no Python):

1. ``groupBy(KEY, round_ts)`` with ``sum``/``count``: partial aggregation runs
   map-side, so a hot tag collapses to one row per bucket per input split
   before the first shuffle.
2. One ``Window`` partitioned by KEY over bucket rows: only bucket-level rows
   (at most one per series and step) are shuffled and sorted.
3. ``explode`` of the ticks between consecutive buckets, in chunks that are
   spread over tasks first, so a gap of any length streams out of bounded
   arrays without a straggler task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plcgrid.functions.columns import (
    DEFAULT_STEP_SECONDS,
    KEY,
    epoch_seconds,
    floor_time,
    format_time,
    int_mean,
    round_half_up,
)

# Ticks generated per row in the inner level of the gap expansion. Bounds the
# array Spark materialises for one gap; longer gaps are split into chunks.
TICK_CHUNK = 4096

# Steps of a series whose ticks are generated by one task. Neighbouring ticks repeat most of
# each other's text, so kept together they take much less space in later shuffles and files.
NEIGHBOUR_STEPS = 1024


def _series_window(keys: tuple[str, ...], ts: str):
    return Window.partitionBy(*keys).orderBy(ts)


def bucket_int_mean(
    kept: DataFrame,
    keys: tuple[str, ...] = KEY,
    ts: str = "round_ts",
    value: str = "value_int",
    out: str = "avg_value",
) -> DataFrame:
    """One row per series and bucket with the integer mean of its values (0 if none)."""
    return kept.groupBy(*keys, ts).agg(int_mean(value).alias(out))


def mean_of_sums(total: Column, n: Column) -> Column:
    """Integer mean from a sum and a count of values: 0 without values, null if ``n`` is null."""
    return F.when(n == 0, F.lit(0)).otherwise(F.call_function("div", total, n)).cast("int")


def series_bucket_means(
    tag_sums: DataFrame, keys: tuple[str, ...] = KEY, ts: str = "round_ts", out: str = "avg_value"
) -> DataFrame:
    """Integer bucket means of each series from per-tag partial sums
    (:func:`plcgrid.operators.readings.tag_bucket_sums`).

    The rows are hash-partitioned on the series key once; that partitioning
    satisfies both this aggregation and the series window that follows, so
    the merge of tags into series adds no exchange of its own.
    """
    mean = mean_of_sums(F.sum("value_sum"), F.sum("value_count"))
    return tag_sums.repartition(*keys).groupBy(*keys, ts).agg(mean.alias(out))


def bucket_values(
    kept: DataFrame,
    keys: tuple[str, ...] = KEY,
    ts: str = "round_ts",
    value: str = "value_int",
    out: str = "values",
) -> DataFrame:
    """One row per series and bucket with its non-null values, repeats kept, ascending.

    Values are first counted per distinct value (map-side combined), so the
    shuffle carries ``(value, count)`` pairs rather than every reading; each
    list is rebuilt from the pairs after the shuffle. A bucket whose values
    all overflowed gets an empty list.
    """
    counted = kept.groupBy(*keys, ts, value).agg(F.count(F.lit(1)).alias("_n"))
    runs = F.when(F.col(value).isNotNull(), F.array_repeat(F.col(value), F.col("_n").cast("int")))
    return counted.groupBy(*keys, ts).agg(
        F.sort_array(F.flatten(F.collect_list(runs))).alias(out)
    )


def series_row_number(
    buckets: DataFrame, keys: tuple[str, ...] = KEY, ts: str = "round_ts", out: str = "rn"
) -> DataFrame:
    """Number the buckets of each series in time order, from 1."""
    return buckets.withColumn(out, F.row_number().over(_series_window(keys, ts)))


def series_previous_point(
    buckets: DataFrame,
    keys: tuple[str, ...] = KEY,
    ts: str = "round_ts",
    value: str = "avg_value",
) -> DataFrame:
    """Add ``<ts>_prev`` and ``<value>_prev`` from the previous bucket of the series.

    The first bucket of a series gets its own time and value. ``value`` is
    never null, so ``coalesce`` with ``lag`` marks exactly the first row.
    """
    w = _series_window(keys, ts)
    prev_ts = F.lag(ts).over(w)
    return buckets.withColumns(
        {
            f"{ts}_prev": F.coalesce(prev_ts, F.col(ts)),
            f"{value}_prev": F.when(prev_ts.isNull(), F.col(value)).otherwise(F.lag(value).over(w)),
        }
    )


def series_segments(
    buckets: DataFrame,
    step_seconds: int = DEFAULT_STEP_SECONDS,
    keys: tuple[str, ...] = KEY,
    ts: str = "round_ts",
    value: str = "avg_value",
) -> DataFrame:
    """One row per bucket with the segment that ends at it.

    Columns: KEY, ``t1`` (the bucket's epoch seconds), ``v1`` (its mean),
    ``v0`` (previous mean) and ``n``: the number of ticks in ``(t0, t1]``,
    at least 1, so the first bucket of a series emits itself.
    """
    prev = series_previous_point(buckets, keys, ts, value)
    t0 = epoch_seconds(f"{ts}_prev")
    t1 = epoch_seconds(ts)
    n = F.greatest(F.call_function("div", t1 - t0, F.lit(step_seconds).cast("long")), F.lit(1).cast("long"))
    return prev.select(
        *keys,
        t1.alias("t1"),
        F.col(f"{value}_prev").alias("v0"),
        F.col(value).alias("v1"),
        n.alias("n"),
    )


def expand_segments(
    segments: DataFrame, step_seconds: int = DEFAULT_STEP_SECONDS, keys: tuple[str, ...] = KEY
) -> DataFrame:
    """Explode each segment into its ticks ``i = 1..n`` (adds column ``i``).

    Ticks are generated in chunks of :data:`TICK_CHUNK`, so no array grows
    with the gap length. The chunk rows (about one per bucket) are first
    spread by series, period (:data:`NEIGHBOUR_STEPS`) and chunk over as many
    tasks as a shuffle has, so many tasks generate the chunks of a gap of years.
    The number is explicit, as Spark would else merge these few rows into one
    task before they grow; the exchange moves bucket-level rows, never ticks.
    """
    chunk = F.lit(TICK_CHUNK).cast("long")
    last_chunk = F.call_function("div", F.col("n") - 1, chunk)
    chunked = segments.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    tasks = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    period = F.call_function("div", F.col("t1"), F.lit(step_seconds * NEIGHBOUR_STEPS).cast("long"))
    chunked = chunked.repartition(tasks, *keys, period, "_chunk")
    lo = F.col("_chunk") * chunk + 1
    hi = F.least((F.col("_chunk") + 1) * chunk, F.col("n"))
    return chunked.withColumn("i", F.explode(F.sequence(lo, hi))).drop("_chunk")


def tick_time(step_seconds: int = DEFAULT_STEP_SECONDS) -> Column:
    """Timestamp of tick ``i`` of a segment: ``t1 - (n - i) * step``."""
    return F.timestamp_seconds(F.col("t1") - (F.col("n") - F.col("i")) * F.lit(step_seconds))


def line_value(v0: Column, v1: Column, i: Column, n: Column) -> Column:
    """``v0 + ((v1 - v0) * i) / n`` in double, multiply first; where ``i = n``, ``v1`` itself."""
    v0 = v0.cast("double")
    v1 = v1.cast("double")
    return F.when(i == n, v1).otherwise(v0 + ((v1 - v0) * i.cast("double")) / n.cast("double"))


def tick_value() -> Column:
    """Linear value of tick ``i`` of a segment."""
    return line_value(F.col("v0"), F.col("v1"), F.col("i"), F.col("n"))


def time_grid(
    buckets: DataFrame, step_seconds: int = DEFAULT_STEP_SECONDS, keys: tuple[str, ...] = KEY
) -> DataFrame:
    """Every tick of each series from its first to its last bucket, once: KEY, ``tick``."""
    segments = series_segments(buckets, step_seconds, keys)
    return expand_segments(segments, step_seconds, keys).select(*keys, tick_time(step_seconds).alias("tick"))


def interpolate_linear(
    buckets: DataFrame, step_seconds: int = DEFAULT_STEP_SECONDS, keys: tuple[str, ...] = KEY
) -> DataFrame:
    """Every tick with its unrounded linear value: KEY, ``tick``, ``value``."""
    segments = series_segments(buckets, step_seconds, keys)
    return expand_segments(segments, step_seconds, keys).select(
        *keys, tick_time(step_seconds).alias("tick"), tick_value().alias("value")
    )


def round_value(df: DataFrame, col: str = "value", scale: int = 2) -> DataFrame:
    """Keep the unrounded ``col`` as ``raw`` and round ``col`` half away from zero."""
    cols = [c for c in df.columns if c != col]
    return df.select(*cols, F.col(col).alias("raw"), round_half_up(col, scale).alias(col))


def grid_rows(
    expanded: DataFrame,
    step_seconds: int = DEFAULT_STEP_SECONDS,
    keys: tuple[str, ...] = KEY,
    extra: tuple[str, ...] = (),
    scale: int = 2,
) -> DataFrame:
    """Final projection of expanded segments: KEY, ``reading_date`` text, rounded ``value``."""
    return expanded.select(
        *keys,
        format_time(tick_time(step_seconds)).alias("reading_date"),
        round_half_up(tick_value(), scale).alias("value"),
        *extra,
    )


def resample_buckets(
    buckets: DataFrame, step_seconds: int = DEFAULT_STEP_SECONDS, keys: tuple[str, ...] = KEY
) -> DataFrame:
    """Regular series from bucket means: KEY, ``reading_date``, ``value``."""
    segments = series_segments(buckets, step_seconds, keys)
    return grid_rows(expand_segments(segments, step_seconds, keys), step_seconds, keys)


def resample_series(kept: DataFrame, step_seconds: int = DEFAULT_STEP_SECONDS) -> DataFrame:
    """Regular series from kept readings (see :func:`plcgrid.operators.readings.kept_readings`).

    Buckets are taken from ``reading_date`` at ``step_seconds``, whatever
    step the input's ``round_ts`` was made with.
    """
    rebucketed = kept.withColumn("round_ts", floor_time("reading_date", step_seconds))
    return resample_buckets(bucket_int_mean(rebucketed), step_seconds)
