"""Where the ticks of a series are generated, and how a single file is compressed."""

from __future__ import annotations

from pyspark.sql import functions as F

from plcgrid.operators.resample import expand_segments
from plcgrid.sinks.csv import sink_single_file


def test_neighbouring_ticks_are_generated_by_one_task_in_order(spark):
    end = F.lit(5 * 1024 * 300_000).cast("long") + F.col("id") * 5
    rows = spark.range(0, 1000, 1, 1).select(F.lit("a").alias("k"), end.alias("t1"), F.lit(1).cast("long").alias("n"))
    found = expand_segments(rows, keys=("k",)).select("t1", F.spark_partition_id().alias("task")).collect()
    assert len({r.task for r in found}) == 1
    assert [r.t1 for r in found] == sorted(r.t1 for r in found) and len(found) == 1000
