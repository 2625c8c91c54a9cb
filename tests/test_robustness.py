"""Strict mode, long gaps, odd line breaks, folders and clocks, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from plcgrid.operators.quality import controller_clock_resets
from plcgrid.operators.readings import MAPPING_DDL, METADATA_DDL, READINGS_DDL, parse_readings
from plcgrid.operators.resample import expand_segments, tick_value
from plcgrid.plans.pipeline import configured_job, sensor_pipeline
from plcgrid.session import in_one_process
from plcgrid.sources import csv as sources

GOOD = [(f"S.PLC1.Eng_I_Temp{i % 3}", f"14-Mar-2026 9:{30 + i % 20}:00.000 PM", str(i)) for i in range(200)]
REGISTRY = [("m1", "v", "s", "d")]


@pytest.mark.parametrize("mapping", [[], [("m1", "PLC9")]])
def test_strict_mode_fails_without_any_machine(spark, scratch_dir, mapping):
    raw = spark.createDataFrame([*GOOD, ("S.PLC1.Eng_Q", "yesterday", "1")], READINGS_DDL).repartition(4)
    result = sensor_pipeline(raw, spark.createDataFrame(REGISTRY, METADATA_DDL), spark.createDataFrame(mapping, MAPPING_DDL))
    with pytest.raises(PySparkException, match="invalid reading"):
        result.write.parquet(f"{scratch_dir}/out")
    assert not os.path.exists(f"{scratch_dir}/out/_SUCCESS")
    with pytest.raises(PySparkException, match="invalid reading"):
        result.count()


def test_strict_mode_equals_drop_on_valid_readings(spark):
    tables = [spark.createDataFrame(r, d) for r, d in ((GOOD, READINGS_DDL), (REGISTRY, METADATA_DDL), ([("m1", "PLC1")], MAPPING_DDL))]
    strict, lenient = (sensor_pipeline(*tables, on_invalid=x) for x in ("error", "drop"))
    assert strict.count() == lenient.count() > 0 and strict.exceptAll(lenient).count() == 0


@pytest.mark.parametrize(("series", "ticks"), [(1, 5_000_000), (400, 3)])
def test_ticks_are_spread_over_tasks(spark, series, ticks):
    rows = spark.range(series).select(F.col("id").alias("k"), F.lit(0).alias("t1"), F.lit(1).alias("v0"), F.lit(5).alias("v1"), F.lit(ticks).cast("long").alias("n"))
    found = expand_segments(rows, keys=("k",)).groupBy(F.spark_partition_id()).count().collect()
    assert len(found) == 8 and sum(r["count"] for r in found) == series * ticks
    assert max(r["count"] for r in found) < series * ticks / 3


def test_bucket_ticks_carry_their_mean(spark):
    row = spark.sql("select -2147483647L v0, 2147483646L v1, 165368161L i, 165368161L n")
    assert row.select(tick_value()).first()[0] == 2147483646.0


def test_only_files_of_the_root_by_default(spark, scratch_dir):
    root = f"{scratch_dir}/with blank"
    for folder, name in ((root, "top"), (f"{root}/hour=7/site=A", "deep")):
        spark.createDataFrame([(name, "t", "v")], READINGS_DDL).write.mode("append").csv(folder)
    found = sources.scan_recursive(spark, root)
    assert found.columns == ["name", "time", "value"] and [r.name for r in found.collect()] == ["top"]
    assert sources.scan_recursive(spark, root, recursive=True).count() == 2


def test_dropping_ragged_lines_leaves_the_session_alone(spark, scratch_dir):
    spark.createDataFrame([("a,b",), ("1,2",), ("3",), ("4,5,6",)], "line string").coalesce(1).write.text(f"{scratch_dir}/ragged")
    before = spark.conf.get("spark.sql.csv.parser.columnPruning.enabled")
    assert sources.csv_scan_drop_malformed(spark, f"{scratch_dir}/ragged").count() == 1
    assert spark.conf.get("spark.sql.csv.parser.columnPruning.enabled") == before


def test_configured_job_reads_times_as_utc(spark, scratch_dir):
    # In New York, 2:30 of this night doesn't exist.
    times = ["08-Mar-2026 1:30:00.000 AM", "08-Mar-2026 2:30:00.000 AM", "08-Mar-2026 3:30:00.000 AM"]
    tables = {"data": ([("S.PLC1.E_I_T", t, "1") for t in times], READINGS_DDL), "metadata": (REGISTRY, METADATA_DDL), "mapping": ([("m1", "PLC1")], MAPPING_DDL)}
    config = {"output": {"path": f"{scratch_dir}/out", "settings": {"format": "csv"}}}
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.csv(f"{scratch_dir}/{name}")
        config[name] = {"path": f"{scratch_dir}/{name}", "settings": {"format": "csv"}, "schemaDDL": ddl}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = configured_job(spark, config)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert spark.read.csv(out).count() == 2 * 3600 // 5 + 1


def test_only_local_sessions_may_go_without_a_shared_folder():
    assert in_one_process("local[4]") and in_one_process("local")
    assert not any(map(in_one_process, ("local-cluster[2,1,1024]", "yarn", "spark://host:7077")))


def test_clock_resets_by_controller_and_type(spark):
    rows = [("S.PLC1.E_I_T", t, "1") for t in ("01-Jan-2000 1:00:00.000 AM", "01-Jan-2000 2:00:00.000 AM", "14-Mar-2026 9:30:00.000 PM")]
    # One day before the window is still inside, a second more isn't.
    rows += [("S.PLC2.E_I_T", "13-Mar-2026 9:30:00.000 PM", "1"), ("S.PLC3.E_Q_T", "13-Mar-2026 9:29:59.000 PM", "Bad")]
    found = controller_clock_resets(parse_readings(spark.createDataFrame(rows, READINGS_DDL), "drop")).orderBy("plc_name").collect()
    assert [tuple(r) for r in found] == [
        ("PLC1", "I", 2, 3, dt.datetime(2000, 1, 1, 1), dt.datetime(2000, 1, 1, 2)),
        ("PLC3", "Q", 1, 1, dt.datetime(2026, 3, 13, 21, 29, 59), dt.datetime(2026, 3, 13, 21, 29, 59)),
    ]
