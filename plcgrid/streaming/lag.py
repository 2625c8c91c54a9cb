"""How late readings land: a stream that compares each landing with all earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plcgrid.functions.columns import epoch_seconds, parse_reading_time
from plcgrid.streaming.files import start_stream

LAG_DDL = "landed_at STRING, rows BIGINT, late_rows BIGINT, max_lag_seconds BIGINT, mean_lag_seconds DOUBLE"
NEWEST_DDL = "name STRING, newest TIMESTAMP"


def times_per_landing(landed: DataFrame) -> DataFrame:
    """Rows per landing, tag and parsed time: ``landed_at, name, at, n``; unparsed times are null."""
    return landed.select("landed_at", "name", parse_reading_time("time").alias("at")).groupBy(
        "landed_at", "name", "at"
    ).agg(F.count(F.lit(1)).alias("n"))


def newest_times(times: DataFrame, known: DataFrame) -> DataFrame:
    """The newest time of every tag in ``known`` and in the landings of ``times``."""
    seen = times.where("name IS NOT NULL AND at IS NOT NULL").select("name", F.col("at").alias("newest"))
    return known.unionByName(seen).groupBy("name").agg(F.max("newest").alias("newest"))


def landing_lag(times: DataFrame, known: DataFrame) -> DataFrame:
    """Per landing: all rows, those older than what had landed before for their tag, and by how much.

    ``known`` holds the newest time of every tag before these landings. Rows of
    one landing never make each other late; neither do null names or unparsed times.
    """
    earlier = Window.partitionBy("name").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        times.where("name IS NOT NULL")
        .groupBy("landed_at", "name")
        .agg(F.max("at").alias("_at"))
        .withColumn("_at", F.max("_at").over(earlier))
        .join(known, "name", "left")
        .select("landed_at", "name", F.greatest("_at", "newest").alias("before"))
    )
    lag = epoch_seconds("before") - epoch_seconds("at")
    rows = times.join(before, ["landed_at", "name"], "left").select("landed_at", "n", F.when(lag > 0, lag).alias("lag"))
    late = F.sum(F.when(F.col("lag").isNotNull(), F.col("n")))
    return rows.groupBy("landed_at").agg(
        F.sum("n").alias("rows"),
        F.coalesce(late, F.lit(0).cast("long")).alias("late_rows"),
        F.max("lag").alias("max_lag_seconds"),
        (F.sum(F.col("lag") * F.col("n")) / late).alias("mean_lag_seconds"),
    )


def stream_landing_lag(df: DataFrame, path: str, checkpoint: str, trigger: str = "availableNow") -> StreamingQuery:
    """Report the lag of every landing of a stream below ``path``.

    Landings must arrive whole and in order. A micro-batch may hold one, or
    several when the stream catches up. Each micro-batch reads the newest time of
    every tag that the one before it stored, and writes its own; a replayed one
    overwrites its two folders with the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = lambda kind, number: f"{path.rstrip('/')}/{kind}/batch_id={number}"
        if batch_id:
            known = spark.read.schema(NEWEST_DDL).parquet(folder("newest", batch_id - 1))
        else:
            known = spark.createDataFrame([], NEWEST_DDL)
        times = times_per_landing(batch).persist()
        try:
            newest_times(times, known).write.mode("overwrite").parquet(folder("newest", batch_id))
            landing_lag(times, known).write.mode("overwrite").parquet(folder("lag", batch_id))
        finally:
            times.unpersist()

    return start_stream(df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def read_landing_lag(spark: SparkSession, path: str) -> DataFrame:
    """The reports of all micro-batches, one row per landing."""
    return spark.read.schema(LAG_DDL).parquet(f"{path.rstrip('/')}/lag").drop("batch_id")
