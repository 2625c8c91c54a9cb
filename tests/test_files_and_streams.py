"""CSV sources and sinks, the descriptor-driven job, and file streams, on small invented rows."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from plcgrid.operators.readings import MAPPING_DDL, READINGS_DDL
from plcgrid.plans.pipeline import configured_job
from plcgrid.sinks import csv as sinks
from plcgrid.sources import csv as sources
from plcgrid.sources.csv import ROUND_TRIP_READ_OPTIONS

# Invented readings with the awkward texts CSV must carry: commas, quotes,
# line breaks, blanks, an empty string, nulls and a header-like line.
AWKWARD = [
    ("N.P1.Hyd_I_Temp", "07-Apr-2017 12:00:01.250 AM", "10"),
    ("N.P1.Hyd_I_Temp", "07-Apr-2017 12:00:01.250 AM", "10"),
    (" N.P1.Hyd_I_Temp ", "07-Apr-2017 12:00:04.999 AM", " 13.9"),
    ("N.P1.Arm_D1", "07-Apr-2017 12:00:05.000 AM", "5\n"),
    ("N.P1.Arm_D1", "07-Apr-2017 12:00:06.000 AM", 'Comm "Fail", code 7'),
    ("ÅSV.P2.Hyd_I2_Flow", None, ""),
    (None, "07-Apr-2017 12:00:00.000 AM", None),
    ("name", "time", "value"),
]


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _data_files(path):
    return [f for f in glob.glob(os.path.join(path, "**", "*"), recursive=True)
            if os.path.isfile(f) and not os.path.basename(f).startswith(("_", "."))]


def test_csv_round_trip_keeps_every_text(spark, scratch_dir):
    raw = spark.createDataFrame(AWKWARD, READINGS_DDL)
    path = os.path.join(scratch_dir, "readings")
    sinks.write_csv(raw.repartition(3), path)
    back = sources.csv_scan_schema(spark, path, READINGS_DDL, **ROUND_TRIP_READ_OPTIONS)
    assert _multiset(back) == _multiset(raw)


def test_csv_sink_formats_doubles_and_overwrites(spark, scratch_dir):
    df = spark.createDataFrame([(10.0, "a"), (12345678.0, ""), (None, None), (14.33, "b")], "value DOUBLE, t STRING")
    path = os.path.join(scratch_dir, "out")
    sinks.csv_sink(spark.createDataFrame([(1.0, "old")], "value DOUBLE, t STRING"), path)
    sinks.csv_sink(df, path)
    back = spark.read.options(header="true", **ROUND_TRIP_READ_OPTIONS).csv(path)
    assert back.columns == ["value", "t"]
    assert sorted(_multiset(back), key=repr) == sorted(
        [("10.0", "a"), ("1.2345678E7", ""), (None, None), ("14.33", "b")], key=repr
    )


def test_single_file_layout(spark, scratch_dir):
    df = spark.range(1000).select(F.col("id").cast("string").alias("x")).repartition(8)
    path = os.path.join(scratch_dir, "one")
    sinks.sink_single_file(df, path)
    assert len(_data_files(path)) == 1
    assert spark.read.option("header", "true").csv(path).count() == 1000


def test_save_modes(spark, scratch_dir):
    df = spark.createDataFrame([("m", "p"), ("m", "q")], MAPPING_DDL)
    path = os.path.join(scratch_dir, "modes")
    counts = []
    for mode in ("overwrite", "append", "ignore"):
        sinks.sink_save_mode(df, path, mode)
        counts.append(spark.read.schema(MAPPING_DDL).csv(path).count())
    assert counts == [2, 4, 4]
    with pytest.raises(Exception):
        sinks.sink_save_mode(df, path, "errorifexists")
    assert spark.read.schema(MAPPING_DDL).csv(path).count() == 4
    with pytest.raises(ValueError):
        sinks.sink_save_mode(df, path, "merge")


def test_versioned_destinations(spark, scratch_dir):
    df = spark.createDataFrame([("m", "p")], MAPPING_DDL)
    root = os.path.join(scratch_dir, "v")
    named = sinks.sink_versioned(df, root, "run_a", True)
    stamped = sinks.sink_versioned(df, root, None, True)
    plain = sinks.resolve_destination(root, "ignored", False)
    assert named == f"{root}/run_a"
    assert stamped.startswith(f"{root}/") and stamped.endswith(".csv")
    assert stamped[len(root) + 1:-4].isdigit()
    assert plain == root
    assert spark.read.schema(MAPPING_DDL).csv(named).count() == 1


def test_one_file_per_record(spark, scratch_dir):
    lines = spark.createDataFrame([("a,b",), ("a,b",), ("c,",)], "line STRING").repartition(2)
    path = os.path.join(scratch_dir, "lines")
    sinks.text_sink_per_record(lines, path, "line")
    assert len(_data_files(path)) == 3
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["a,b", "a,b", "c,"]


def test_drop_malformed_and_permissive(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "dims")
    os.makedirs(folder)
    # Invented registry and mapping files with ragged lines.
    with open(os.path.join(folder, "metadata.csv"), "w") as f:
        f.write("machine_type,machine_vendor,machine_serial_number,machine_production_date\n")
        f.write("pump,Acme,SN1,09-May-2003 12:00:00.000 AM\n")
        f.write("mill,Acme,SN2,10-May-2004 12:00:00.000 AM\n")
        f.write("fan,Acme\n")
        f.write("saw,Acme,SN3,d,extra\n")
    with open(os.path.join(folder, "mapping.csv"), "w") as f:
        f.write("machine_type,plc_name\n")
        f.write("pump,P1\n")
        f.write("mill,Acme,P2\n")
        f.write("fan\n")
    metadata = sources.csv_scan_drop_malformed(spark, os.path.join(folder, "metadata.csv"))
    assert metadata.count() == 2
    assert sorted(r.machine_type for r in metadata.collect()) == ["mill", "pump"]
    mapping = sources.csv_scan_permissive(spark, os.path.join(folder, "mapping.csv"))
    assert sorted(_multiset(mapping), key=repr) == sorted([("pump", "P1"), ("mill", "Acme"), ("fan", None)], key=repr)


def test_inference_reads_digit_keys_as_numbers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "digits.csv")
    with open(path, "w") as f:
        f.write("machine_type,plc_name\npump,007\n")
    df = sources.csv_scan_infer(spark, path)
    assert dict(df.dtypes)["plc_name"] == "int"
    assert df.first().plc_name == 7


def test_recursive_lookup(spark, scratch_dir):
    root = os.path.join(scratch_dir, "nested")
    raw = spark.createDataFrame(AWKWARD[:4], READINGS_DDL)
    sinks.write_csv(raw.limit(1), root, mode="append")
    sinks.write_csv(raw, os.path.join(root, "hour=1", "site=N"), mode="append")
    deep = sources.scan_recursive(spark, root, READINGS_DDL, recursive=True, **ROUND_TRIP_READ_OPTIONS)
    assert deep.count() == 5


def _job_files(spark, base):
    raw = spark.createDataFrame(AWKWARD[:5], READINGS_DDL)
    sinks.write_csv(raw, f"{base}/readings")
    spark.createDataFrame([("pump", "Acme", "SN1", "d")], "machine_type STRING, machine_vendor STRING, machine_serial_number STRING, machine_production_date STRING").write.option("header", "true").csv(f"{base}/metadata")
    spark.createDataFrame([("pump", "P1")], MAPPING_DDL).write.option("header", "true").csv(f"{base}/mapping")
    read = dict(ROUND_TRIP_READ_OPTIONS)
    return {
        "data": {"path": f"{base}/readings", "settings": {"format": "csv", **read}, "schemaDDL": READINGS_DDL},
        "metadata": {"path": f"{base}/metadata", "settings": {"format": "csv", "header": "true", "inferSchema": "true", "mode": "DROPMALFORMED"}},
        "mapping": {"path": f"{base}/mapping", "settings": {"format": "csv", "header": "true", "inferSchema": "true"}},
        "output": {"path": f"{base}/out", "settings": {"format": "csv", "header": "true"}, "coalesce": True},
    }


def test_configured_job_rejects_bad_descriptors(spark, scratch_dir):
    config = _job_files(spark, scratch_dir)
    with pytest.raises(ValueError):
        configured_job(spark, config, overrides={"data": {"settings": {"format": "parquet"}}})
    with pytest.raises(ValueError):
        configured_job(spark, config, overrides={"output": {"bogus": 1}})


def _arrive(spark, source, rows):
    sinks.write_csv(spark.createDataFrame(rows, READINGS_DDL).coalesce(1), source, mode="append")
