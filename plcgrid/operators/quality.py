"""Data-quality reports over raw readings and the two dimensions.

Each report is an aggregation with map-side combine: duplicates, corrections
and tag lists are counted per distinct value before the shuffle, so a hot tag
or a hot controller never sends its raw rows to one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plcgrid.functions.columns import (
    INPUT_TYPES,
    KEY,
    is_input_type,
    is_numeric_text,
    split_tag_columns,
    truncate_to_int,
    with_tag_parts,
)
from plcgrid.operators.readings import rejection_reason


def reading_quarantine(raw: DataFrame) -> DataFrame:
    """Every invalid raw row with the first reason that applies."""
    return raw.select(
        "name", "time", "value", rejection_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


# Stages of the job, in order, as reported by rejection_counts.
REJECTION_STAGES = ("invalid", "type", "not_numeric", "overflow", "kept")


def rejection_counts(raw: DataFrame, types: tuple[str, ...] = INPUT_TYPES) -> DataFrame:
    """Rows removed or marked at each stage, from a single pass over the readings.

    A global aggregate of conditional counts (partial counts per task, one
    row after the shuffle) is unpivoted into one row per stage.
    """
    tagged = raw.select(
        rejection_reason().alias("reason"),
        split_tag_columns("name", KEY)[3].alias("reading_type"),
        "value",
    )
    invalid = F.col("reason").isNotNull()
    typed = ~invalid & F.col("reading_type").isin(*types)
    wrong_type = ~invalid & ~F.coalesce(F.col("reading_type").isin(*types), F.lit(False))
    numeric = is_numeric_text("value")
    kept = typed & numeric
    counts = tagged.agg(
        F.count_if(invalid).alias("invalid"),
        F.count_if(wrong_type).alias("type"),
        F.count_if(typed & ~numeric).alias("not_numeric"),
        F.count_if(kept & truncate_to_int("value").isNull()).alias("overflow"),
        F.count_if(kept).alias("kept"),
    )
    stack = ", ".join(f"'{s}', `{s}`" for s in REJECTION_STAGES)
    return counts.selectExpr(f"stack({len(REJECTION_STAGES)}, {stack}) AS (stage, rows)")


def empty_mean_buckets(tag_sums: DataFrame) -> DataFrame:
    """Series buckets whose readings all overflowed (mean 0, still a bucket).

    Input: per-tag bucket sums (:func:`plcgrid.operators.readings.tag_bucket_sums`).
    """
    return (
        tag_sums.groupBy(*KEY, "round_ts")
        .agg(F.sum("value_count").alias("_values"), F.sum("rows").alias("readings"))
        .where(F.col("_values") == 0)
        .drop("_values")
    )


def merged_tag_series(tag_sums: DataFrame) -> DataFrame:
    """Series fed by two or more distinct tag texts, with the sorted tag list.

    Input: per-tag bucket sums, so each tag text is one row per bucket.
    """
    tags = tag_sums.select(*KEY, "name").distinct()
    return (
        tags.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("tag_count"), F.sort_array(F.collect_list("name")).alias("tags"))
        .where(F.col("tag_count") >= 2)
    )


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """Whole rows delivered two or more times, with their number of copies."""
    return (
        raw.repartition("name", "time", "value")
        .groupBy("name", "time", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def corrected_readings(raw: DataFrame) -> DataFrame:
    """Tag and time pairs delivered with two or more distinct non-null values."""
    per_value = (
        raw.where(F.col("name").isNotNull() & F.col("time").isNotNull())
        .repartition("name", "time")
        .groupBy("name", "time", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_value.groupBy("name", "time")
        .agg(
            F.sort_array(F.collect_list("value")).alias("values"),
            F.sum("_n").alias("deliveries"),
        )
        .where(F.size("values") >= 2)
    )


def tag_dictionary(raw: DataFrame, types: tuple[str, ...] = INPUT_TYPES) -> DataFrame:
    """Every distinct tag text with its parts, input-type flag and row count.

    Tags are counted first and split afterwards, so the split runs once per
    distinct tag rather than once per reading.
    """
    counted = raw.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("readings"))
    with_parts = with_tag_parts(counted)
    return with_parts.select(
        "name",
        is_input_type("reading_type", types).alias("input_type"),
        "readings",
        *KEY,
    )


def mapping_conflicts(mapping: DataFrame) -> DataFrame:
    """Controllers on two or more mapping rows, the machine types they map to, and
    whether all their rows are identical."""
    per_row = mapping.where(F.col("plc_name").isNotNull()).groupBy("plc_name", "machine_type").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_row.groupBy("plc_name")
        .agg(
            F.sum("_n").alias("rows"),
            F.sort_array(F.collect_list("machine_type")).alias("machine_types"),
            (F.count(F.lit(1)) == 1).alias("identical"),
        )
        .where(F.col("rows") >= 2)
        .select("plc_name", "rows", "machine_types", "identical")
    )


def metadata_duplicate_types(metadata: DataFrame) -> DataFrame:
    """Machine types registered two or more times, their distinct serials, and
    whether all their rows are identical."""
    cols = ("machine_vendor", "machine_serial_number", "machine_production_date")
    per_row = metadata.where(F.col("machine_type").isNotNull()).groupBy("machine_type", *cols).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_row.groupBy("machine_type")
        .agg(
            F.sum("_n").alias("rows"),
            F.count_distinct("machine_serial_number").alias("serials"),
            (F.count(F.lit(1)) == 1).alias("identical"),
        )
        .where(F.col("rows") >= 2)
    )


# When the plant was running, in UTC, and how far beyond that a clock may be.
ACTIVE_WINDOW = ("2026-03-14 21:30:00", "2026-03-15 13:30:00")
CLOCK_MARGIN_SECONDS = 86_400


def controller_clock_resets(
    parsed: DataFrame, window: tuple[str, str] = ACTIVE_WINDOW, margin_seconds: int = CLOCK_MARGIN_SECONDS
) -> DataFrame:
    """Controllers and reading types with readings stamped far outside the active ``window``.

    A clock that starts anew after a power loss stamps readings years away,
    which would be joined to the others by a filled gap of that length. Counts
    these readings (``resets``) and all (``readings``), with the first and last
    time among the former. Exactly ``margin_seconds`` away is still inside.
    """
    start, end = (F.lit(t).cast("timestamp") for t in window)
    margin = F.make_dt_interval(secs=F.lit(margin_seconds))
    off = (F.col("reading_date") < start - margin) | (F.col("reading_date") > end + margin)
    stamped = F.when(off, F.col("reading_date"))
    counted = parsed.groupBy("plc_name", "reading_type").agg(
        F.count(stamped).alias("resets"),
        F.count(F.lit(1)).alias("readings"),
        F.min(stamped).alias("first_time"),
        F.max(stamped).alias("last_time"),
    )
    return counted.where("resets > 0")
