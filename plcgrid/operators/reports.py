"""Reports on resampled series, computed from bucket rows.

Grid sizes follow from the first and last bucket of a series, so none of
these reports explodes the grid: ticks of a series are
``(last - first) / step + 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plcgrid.functions.columns import (
    DEFAULT_STEP_SECONDS,
    INPUT_TYPES,
    KEY,
    epoch_seconds,
    format_time,
    is_numeric_text,
    with_tag_parts,
)
from plcgrid.operators.resample import mean_of_sums


def series_catalog(tag_sums: DataFrame) -> DataFrame:
    """Per series: readings, distinct tags, buckets, first and last bucket.

    Input: per-tag bucket sums (one row per tag text and bucket). They are
    shuffled once, by series; windows then mark the first row of each tag and
    of each bucket, so counting the marks gives both distinct counts.
    """
    first_of = lambda c: F.row_number().over(Window.partitionBy(*KEY, c).orderBy(c)) == 1
    marked = tag_sums.repartition(*KEY).withColumns({"_tag": first_of("name"), "_bucket": first_of("round_ts")})
    return marked.groupBy(*KEY).agg(
        F.sum("rows").alias("readings"),
        F.count_if("_tag").alias("tags"),
        F.count_if("_bucket").alias("buckets"),
        F.min("round_ts").alias("first_bucket"),
        F.max("round_ts").alias("last_bucket"),
    )


def series_bounds(buckets: DataFrame, step_seconds: int = DEFAULT_STEP_SECONDS) -> DataFrame:
    """Per series: first and last bucket, buckets observed and grid ticks."""
    first = epoch_seconds(F.min("round_ts"))
    last = epoch_seconds(F.max("round_ts"))
    return buckets.groupBy(*KEY).agg(
        F.min("round_ts").alias("first_bucket"),
        F.max("round_ts").alias("last_bucket"),
        F.count(F.lit(1)).alias("observed"),
        (F.call_function("div", last - first, F.lit(step_seconds).cast("long")) + 1).alias("ticks"),
    )


def series_extent(buckets: DataFrame, step_seconds: int = DEFAULT_STEP_SECONDS) -> DataFrame:
    """Per series: grid ticks, observed buckets, filled ticks and the filled share."""
    bounds = series_bounds(buckets, step_seconds)
    filled = F.col("ticks") - F.col("observed")
    return bounds.select(
        *KEY,
        "ticks",
        "observed",
        filled.alias("filled"),
        (filled.cast("double") / F.col("ticks").cast("double")).alias("fill_share"),
    )


def bucket_gaps(buckets: DataFrame) -> DataFrame:
    """Consecutive bucket pairs of each series: KEY, ``gap_start``, ``gap_end``, ``seconds``."""
    w = Window.partitionBy(*KEY).orderBy("round_ts")
    prev = F.lag("round_ts").over(w)
    return (
        buckets.select(*KEY, prev.alias("gap_start"), F.col("round_ts").alias("gap_end"))
        .where(F.col("gap_start").isNotNull())
        .withColumn("seconds", epoch_seconds("gap_end") - epoch_seconds("gap_start"))
    )


def gap_report(
    buckets: DataFrame, min_seconds: int = 60, step_seconds: int = DEFAULT_STEP_SECONDS
) -> DataFrame:
    """Gaps longer than ``min_seconds`` between consecutive buckets, with the ticks filled in."""
    missing = F.call_function("div", F.col("seconds"), F.lit(step_seconds).cast("long")) - 1
    return (
        bucket_gaps(buckets)
        .where(F.col("seconds") > min_seconds)
        .withColumn("missing_ticks", missing)
    )


def longest_gap_per_series(buckets: DataFrame) -> DataFrame:
    """Longest gap of each series with two or more buckets; the earliest wins ties.

    One aggregate over the gap rows: the minimum of ``(-seconds, gap_start)``
    is the longest, earliest gap, and it combines map-side.
    """
    gaps = bucket_gaps(buckets)
    best = F.min(F.struct((-F.col("seconds")).alias("neg"), F.col("gap_start"), F.col("gap_end")))
    return gaps.groupBy(*KEY).agg(best.alias("_g")).select(
        *KEY,
        F.col("_g.gap_start").alias("gap_start"),
        F.col("_g.gap_end").alias("gap_end"),
        (-F.col("_g.neg")).alias("seconds"),
    )


def latest_value_per_series(buckets: DataFrame) -> DataFrame:
    """Last grid tick of each series and its value: the last bucket's mean as a double."""
    last = F.max_by(F.struct("round_ts", "avg_value"), "round_ts")
    return buckets.groupBy(*KEY).agg(last.alias("_l")).select(
        *KEY,
        format_time("_l.round_ts").alias("reading_date"),
        F.col("_l.avg_value").cast("double").alias("value"),
    )


def series_value_range(buckets: DataFrame) -> DataFrame:
    """Per series: lowest and highest bucket mean, the earliest bucket holding each,
    and the number of buckets; a range check for every sensor.

    One aggregate over bucket rows: the minimum of ``(mean, time)`` is the
    lowest mean at its earliest bucket, and the minimum of ``(-mean, time)``
    the highest; both combine map-side.
    """
    mean = F.col("avg_value").cast("long")
    low = F.min(F.struct(mean.alias("v"), F.col("round_ts").alias("t")))
    high = F.min(F.struct((-mean).alias("v"), F.col("round_ts").alias("t")))
    return buckets.groupBy(*KEY).agg(low.alias("_lo"), high.alias("_hi"), F.count(F.lit(1)).alias("buckets")).select(
        *KEY,
        F.col("_lo.v").cast("int").alias("min_value"),
        F.col("_lo.t").alias("min_at"),
        (-F.col("_hi.v")).cast("int").alias("max_value"),
        F.col("_hi.t").alias("max_at"),
        "buckets",
    )


def hourly_bucket_means(hourly_tag_sums: DataFrame) -> DataFrame:
    """Integer mean per series and clock hour, with the hour's row count.

    Input: per-tag sums bucketed at one hour
    (``tag_bucket_sums(raw, step_seconds=3600)``).
    """
    mean = mean_of_sums(F.sum("value_sum"), F.sum("value_count"))
    return hourly_tag_sums.groupBy(*KEY, F.col("round_ts").alias("hour_ts")).agg(
        mean.alias("avg_value"), F.sum("rows").alias("readings")
    )


def controller_activity(valid: DataFrame, types: tuple[str, ...] = INPUT_TYPES) -> DataFrame:
    """Per controller: kept readings, series, first and last reading time.

    Input: validated readings (``name``, ``value``, ``reading_date``; see
    :func:`plcgrid.operators.readings.validate_readings`). Numeric readings
    are counted per tag text first (map-side, so a hot tag collapses before
    the shuffle); tags are split on those rows, merged into series, and the
    series are summed per controller.
    """
    per_tag = valid.where(is_numeric_text("value")).groupBy("name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("reading_date").alias("_first"),
        F.max("reading_date").alias("_last"),
    )
    tagged = with_tag_parts(per_tag).where(F.col("reading_type").isin(*types))
    per_series = tagged.groupBy(*KEY).agg(
        F.sum("_n").alias("_n"), F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    return per_series.groupBy("plc_name").agg(
        F.sum("_n").alias("readings"),
        F.count(F.lit(1)).alias("series"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
    )


def busiest_series(tag_sums: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` series with the most kept readings, ranked 1..k.

    Ties go to the smaller KEY (nulls first). ``orderBy().limit(k)`` plans a
    per-partition top-k, so only ``k`` rows per partition reach the final task.
    """
    counts = tag_sums.groupBy(*KEY).agg(F.sum("rows").alias("readings"))
    order = [F.col("readings").desc()] + [F.col(c).asc_nulls_first() for c in KEY]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "readings", *KEY)


def unmapped_controllers(
    buckets: DataFrame, dimension: DataFrame, step_seconds: int = DEFAULT_STEP_SECONDS
) -> DataFrame:
    """Controllers whose series the machine join drops, with their series and ticks.

    Ticks come from series bounds, and the anti join runs on one row per
    controller; a null controller never matches and so is always listed.
    """
    per_plc = series_bounds(buckets, step_seconds).groupBy("plc_name").agg(
        F.count(F.lit(1)).alias("series"), F.sum("ticks").alias("ticks")
    )
    mapped = dimension.select("plc_name").where(F.col("plc_name").isNotNull()).distinct()
    return per_plc.join(mapped, "plc_name", "left_anti")


def machine_output_counts(
    buckets: DataFrame, dimension: DataFrame, step_seconds: int = DEFAULT_STEP_SECONDS
) -> DataFrame:
    """Enriched output per machine type: distinct series, rows, first and last tick.

    Computed from series bounds joined to the dimension: rows of a series
    and dimension pair are the series' ticks, so the grid is never built.
    """
    bounds = series_bounds(buckets, step_seconds)
    joined = bounds.join(dimension.select("plc_name", "machine_type"), "plc_name", "inner")
    return joined.groupBy("machine_type").agg(
        F.count_distinct(F.struct(*KEY)).alias("series"),
        F.sum("ticks").alias("rows"),
        format_time(F.min("first_bucket")).alias("first_date"),
        format_time(F.max("last_bucket")).alias("last_date"),
    )
