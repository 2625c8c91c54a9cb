"""Reports on registered machines: their condition, and repairs for controllers that no machine fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plcgrid.functions.columns import DEFAULT_STEP_SECONDS
from plcgrid.operators.condition import sensor_outliers
from plcgrid.operators.reports import bucket_gaps, series_bounds


def controller_condition(buckets: DataFrame, step_seconds: int = DEFAULT_STEP_SECONDS) -> DataFrame:
    """Per controller: series, last bucket, buckets and ticks, longest gap and outliers.

    Input: KEY, ``round_ts``, ``avg_value`` and ``valued``, which is false for
    buckets that hold no value. Those count as observed, but are no outliers.
    """
    bounds = series_bounds(buckets, step_seconds).groupBy("plc_name").agg(
        F.count(F.lit(1)).alias("series"),
        F.max("last_bucket").alias("last_time"),
        F.sum("observed").alias("observed"),
        F.sum("ticks").alias("ticks"),
    )
    gaps = bucket_gaps(buckets).groupBy("plc_name").agg(F.max("seconds").alias("longest"))
    outliers = sensor_outliers(buckets.where("valued").drop("valued")).groupBy("plc_name").agg(F.count(F.lit(1)).alias("found"))
    known = bounds.where(F.col("plc_name").isNotNull())
    return known.join(gaps, "plc_name", "left").join(outliers, "plc_name", "left").select(
        *bounds.columns,
        F.coalesce("longest", F.lit(0).cast("long")).alias("longest_gap_seconds"),
        F.coalesce("found", F.lit(0).cast("long")).alias("outliers"),
    )


def machine_health_report(condition: DataFrame, metadata: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per registered machine type, with the condition of all its controllers.

    ``condition`` comes from :func:`controller_condition`. Machines without
    controllers or readings are listed too. A controller that is mapped to two
    machines counts for both; repeated rows in either table change nothing.
    """
    machines = metadata.select("machine_type").where(F.col("machine_type").isNotNull()).distinct()
    owned = mapping.select("machine_type", "plc_name").where(F.col("plc_name").isNotNull()).distinct()
    none = F.lit(0).cast("long")
    per_machine = owned.join(condition, "plc_name", "left").groupBy("machine_type").agg(
        F.count(F.lit(1)).alias("controllers"),
        F.count_if(F.col("series").isNull()).alias("silent_controllers"),
        F.sum("series").alias("series"),
        F.max("last_time").alias("last_time"),
        (F.sum("observed") / F.sum("ticks")).alias("observed_share"),
        F.max("longest_gap_seconds").alias("longest_gap_seconds"),
        F.sum("outliers").alias("outliers"),
    )
    counts = {c: F.coalesce(F.col(c), none) for c in ("controllers", "silent_controllers", "series", "outliers")}
    return machines.join(per_machine, "machine_type", "left").withColumns(counts)


def loose_name(name: str | Column) -> Column:
    """``name`` without outer blanks, case and zeros before a number; null if nothing but blanks is left."""
    bare = F.lower(F.trim(F.col(name) if isinstance(name, str) else name))
    return F.nullif(F.regexp_replace(bare, "(?<![0-9])0+(?=[0-9])", ""), F.lit(""))


def mapping_repairs(unmapped: DataFrame, metadata: DataFrame, mapping: DataFrame) -> DataFrame:
    """Machines that fit an unmapped controller once names are compared by :func:`loose_name`.

    ``unmapped`` comes from :func:`plcgrid.operators.reports.unmapped_controllers`.
    ``machines`` counts a controller's different machine types; where it is 1,
    the repair is unambiguous.
    """
    controllers = unmapped.select("plc_name", "ticks", loose_name("plc_name").alias("_plc"))
    mapped = mapping.select(
        F.col("plc_name").alias("mapped_plc_name"),
        F.col("machine_type").alias("mapped_machine_type"),
        loose_name("plc_name").alias("_plc"),
        loose_name("machine_type").alias("_type"),
    ).distinct()
    registered = metadata.select("machine_type", loose_name("machine_type").alias("_type")).distinct()
    found = controllers.join(mapped, "_plc").join(registered, "_type")
    number = F.dense_rank().over(Window.partitionBy("plc_name").orderBy("_type"))
    machines = F.max("_number").over(Window.partitionBy("plc_name")).cast("long")
    return found.withColumn("_number", number).select(
        "plc_name", "mapped_plc_name", "mapped_machine_type", "machine_type", "ticks", machines.alias("machines")
    )
