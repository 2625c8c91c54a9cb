"""Bucket means from the readings stream itself, with a limit on how late a reading may land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plcgrid.functions.columns import (
    DEFAULT_STEP_SECONDS,
    INPUT_TYPES,
    KEY,
    epoch_seconds,
    is_numeric_text,
    truncate_to_int,
    with_tag_parts,
)
from plcgrid.operators.readings import validate_readings
from plcgrid.operators.resample import mean_of_sums
from plcgrid.streaming.files import start_stream

NEWEST_DDL = "landed_at STRING, newest BIGINT"
SUMS_DDL = ", ".join(f"{c} STRING" for c in KEY) + ", round_ts TIMESTAMP, value_sum BIGINT, value_count BIGINT, readings BIGINT"
LATE_DDL = "landed_at STRING, name STRING, time STRING, value STRING"


def kept_with_landing(landed: DataFrame) -> DataFrame:
    """Valid, input-type, numeric readings as they landed, with KEY and epoch seconds ``at``."""
    # The landing travels in a struct beside the name, as validation keeps only the columns of a reading.
    tagged = landed.where("name IS NOT NULL").select(F.struct("name", "landed_at").alias("name"), "time", "value")
    valid = validate_readings(tagged, "drop").where(is_numeric_text("value"))
    rows = valid.select("name.landed_at", "name.name", "time", "value", epoch_seconds("reading_date").alias("at"))
    return with_tag_parts(rows).where(F.col("reading_type").isin(*INPUT_TYPES))


def newest_before(newest: DataFrame) -> DataFrame:
    """Per landing, the newest reading time of all earlier ones (``before``), from their own newest times."""
    earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    each = newest.groupBy("landed_at").agg(F.max("newest").alias("newest"))
    return each.select("landed_at", F.max("newest").over(earlier).alias("before"))


def stream_bucket_means(
    df: DataFrame,
    path: str,
    checkpoint: str,
    delay_seconds: int = 3600,
    step_seconds: int = DEFAULT_STEP_SECONDS,
    trigger: str = "availableNow",
) -> StreamingQuery:
    """Sum up a stream of landings per series and bucket below ``path``.

    A reading is too late once its bucket ended ``delay_seconds`` or more before the newest
    time of earlier landings. It changes no bucket and is listed in a table of
    its own. Landings must arrive in the order of ``landed_at``; a micro-batch
    may hold one, several or a part of one.

    Every micro-batch writes the sums of its own readings, the late ones and
    the newest time of each landing. A replayed one overwrites these three
    folders with the same rows, so nothing is lost or counted twice.
    """
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        put = lambda rows, kind: rows.write.mode("overwrite").parquet(f"{root}/{kind}/batch_id={batch_id}")
        rows = kept_with_landing(batch).persist()
        try:
            put(rows.groupBy("landed_at").agg(F.max("at").alias("newest")), "newest")
            known = spark.read.schema(f"{NEWEST_DDL}, batch_id BIGINT").parquet(f"{root}/newest").where(F.col("batch_id") <= batch_id)
            bucket = F.col("at") - F.pmod("at", F.lit(step_seconds))
            late = F.coalesce(bucket + step_seconds <= F.col("before") - delay_seconds, F.lit(False))
            judged = rows.join(F.broadcast(newest_before(known)), "landed_at").withColumn("late", late)
            put(judged.where("late").select("landed_at", "name", "time", "value"), "late")
            value = truncate_to_int("value").cast("long")
            sums = judged.where("NOT late").groupBy(*KEY, F.timestamp_seconds(bucket).alias("round_ts")).agg(
                F.sum(value).alias("value_sum"), F.count(value).alias("value_count"), F.count(F.lit(1)).alias("readings")
            )
            put(sums, "sums")
        finally:
            rows.unpersist()

    return start_stream(df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def read_bucket_means(spark: SparkSession, path: str) -> DataFrame:
    """The integer mean and number of readings of every series and bucket so far."""
    sums = spark.read.schema(SUMS_DDL).parquet(f"{path.rstrip('/')}/sums")
    return sums.groupBy(*KEY, "round_ts").agg(
        mean_of_sums(F.sum("value_sum"), F.sum("value_count")).alias("avg_value"), F.sum("readings").alias("readings")
    )


def read_late_readings(spark: SparkSession, path: str) -> DataFrame:
    """The readings that landed too late, as they landed."""
    return spark.read.schema(LATE_DDL).parquet(f"{path.rstrip('/')}/late").drop("batch_id")
