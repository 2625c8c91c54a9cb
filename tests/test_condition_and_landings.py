"""Condition monitoring and late readings on invented rows, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta
from statistics import mean, stdev

import pytest

from plcgrid.functions.columns import KEY
from plcgrid.operators import condition
from plcgrid.operators.readings import MAPPING_DDL, METADATA_DDL, READINGS_DDL
from plcgrid.plans import duckdb_sql, queries
from plcgrid.plans.pipeline import configured_enrichment, valued_buckets
from plcgrid.streaming import lag

from .compare import diff, duckdb_rows, same
from .conftest import data_dir

LANDED_DDL = f"landed_at STRING, {READINGS_DDL}"
BUCKETS_DDL = ", ".join(f"{c} STRING" for c in KEY) + ", round_ts TIMESTAMP, avg_value INT"
START = datetime(2026, 3, 14, 13)


def at(seconds: int) -> datetime:
    return START + timedelta(seconds=seconds)


def time_text(seconds: int) -> str:
    return at(seconds).strftime("%d-%b-%Y %I:%M:%S.000 %p")


def buckets_of(spark, series: dict[tuple, list[int]]):
    rows = [(*key, at(5 * i), v) for key, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, BUCKETS_DDL)


def rows_of(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_states_last_until_the_next_one(spark):
    door, lamp = ("S", "P1", "Door", "D1", None), ("S", "P1", "Lamp", "D1", None)
    found = condition.digital_state_intervals(buckets_of(spark, {door: [0, 0, 1, 1, 1, 0], lamp: [1]}))
    assert rows_of(found, "sub_system_name", "started_at", "ended_at", "state", "seconds", "buckets") == [
        ("Door", at(0), at(10), 0, 10, 2),
        ("Door", at(10), at(25), 1, 15, 3),
        ("Door", at(25), at(25), 0, 0, 1),
        ("Lamp", at(0), at(0), 1, 0, 1),
    ]


def test_a_bucket_of_overflowed_values_has_no_state(spark):
    raw = spark.createDataFrame(
        [("S.P1.U_D1", time_text(0), "1"), ("S.P1.U_D1", time_text(5), "99999999999"), ("S.P1.U_D1", time_text(10), "1")],
        READINGS_DDL,
    )
    found = condition.digital_state_intervals(valued_buckets(raw))
    assert rows_of(found, "started_at", "ended_at", "buckets") == [(at(0), at(10), 2)]


def test_outliers_do_not_depend_on_the_level(spark):
    values = [10, 12] * 20 + [90]
    series = {("S", "P1", "U", "I", name): [v + level for v in values] for name, level in [("low", -95), ("high", 2_000_000_000)]}
    series[("S", "P1", "U", "I", "flat")] = [7] * 50
    series[("S", "P1", "U", "I", "single")] = [7]
    found = rows_of(condition.sensor_outliers(buckets_of(spark, series)), "reading_attribute", "round_ts", "score")
    assert [r[:2] for r in found] == [("high", at(200)), ("low", at(200))]
    assert found[0][2] == found[1][2] == pytest.approx((90 - mean(values)) / stdev(values))
    assert condition.sensor_outliers(buckets_of(spark, series), threshold=7).count() == 0


def test_outliers_match_their_statement(spark):
    # The two add up doubles in different orders, so scores are compared to nine digits.
    shorter = lambda rows: [tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in rows]
    for scale in ("sf0.001", "odd"):
        df = queries.sensor_outliers(spark, data_dir(scale))
        cols, expected = duckdb_rows(data_dir(scale), duckdb_sql.SENSOR_OUTLIERS_SQL)
        got = [tuple(r) for r in df.collect()]
        assert df.columns == cols
        assert same(shorter(got), shorter(expected)), diff(got, expected)


def test_correlated_sensors(spark):
    one = list(range(40))
    series = {
        ("S", "P1", None, "I", "a"): one,
        ("S", "P1", "U", "I", "b"): [-3 * v for v in one],
        ("S", "P1", "U", "I", "flat"): [1] * 40,
        ("S", "P1", "U", "I", "short"): one[:29],
        ("S", "P2", "U", "I", "other"): one,
        ("S", None, "U", "I", "x"): one,
        ("S", None, "U", "I", "y"): one,
    }
    found = condition.sensor_correlation(buckets_of(spark, series))
    assert rows_of(found, "reading_attribute_a", "reading_attribute_b", "buckets", "correlation") == [
        ("a", "b", 40, -1.0),
        ("a", "flat", 40, None),
        ("b", "flat", 40, None),
    ]


LANDED = [
    ("1", "S.P1.U_I_T", time_text(0), "0"),
    ("1", "S.P1.U_I_T", time_text(20), "40"),
    ("1", "S.P1.U_I_Other", time_text(0), "1"),
    ("2", "S.P1.U_I_T", time_text(10), "30"),
    ("2", "S.P1.U_I_T", time_text(30), "50"),
    ("2", "S.P1.U_I_T", time_text(0), "0"),
    ("2", "S.P1.U_I_Other", time_text(0), None),
    ("3", None, time_text(0), "1"),
    ("3", "S.P1.U_I_T", "no time", "1"),
    ("3", "S.P1.U_I_T", time_text(30), "50"),
    ("3", "S.P1.U_I_T", time_text(30), "9"),
]


def test_configured_enrichment_streams_what_batch_writes(spark, scratch_dir):
    raw = spark.createDataFrame([(f"S.P{i % 3}.U_I_T", time_text(i), f"{i}.50") for i in range(30)], READINGS_DDL)
    tables = {
        "metadata": spark.createDataFrame([("pump", "Acme", "007", "d"), ("pump", None, "008", "d")], METADATA_DDL),
        "mapping": spark.createDataFrame([("pump", "P1"), ("pump", "P2")], MAPPING_DDL),
    }
    config = {"data": {"path": f"{scratch_dir}/data", "settings": {"format": "csv"}, "schemaDDL": READINGS_DDL}}
    for (name, table), ddl in zip(tables.items(), (METADATA_DDL, MAPPING_DDL)):
        table.write.csv(f"{scratch_dir}/{name}")
        config[name] = {"path": f"{scratch_dir}/{name}", "settings": {"format": "csv"}, "schemaDDL": ddl}
    settings = {"format": "csv", "header": "true", "checkpointLocation": f"{scratch_dir}/checkpoint"}
    config["output"] = {"path": f"{scratch_dir}/streamed", "settings": settings}
    streaming = {"data": {"isStreaming": True}}
    for part in raw.randomSplit([1.0, 1.0], seed=3):
        part.write.mode("append").csv(f"{scratch_dir}/data")
        streamed = configured_enrichment(spark, config, streaming)
    configured_enrichment(spark, config, streaming)
    batch = configured_enrichment(spark, config, {"output": {"path": f"{scratch_dir}/batch"}})
    read = lambda path: spark.read.option("header", "true").csv(path)
    assert rows_of(read(streamed), *read(streamed).columns) == rows_of(read(batch), *read(batch).columns)
    assert read(batch).count() == 40
    with pytest.raises(ValueError):
        configured_enrichment(spark, config, {"data": {"isStreaming": True, "schemaDDL": None}})
