"""Machine reports and alike sensors, against their SQL and on invented rows with known results."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from plcgrid.functions.columns import KEY
from plcgrid.operators.alike import alike_sensors
from plcgrid.operators.machines import mapping_repairs
from plcgrid.operators.readings import MAPPING_DDL, METADATA_DDL
from plcgrid.plans import duckdb_sql, queries

from .compare import diff, duckdb_rows, same
from .conftest import data_dir


def test_repairs_ignore_blanks_case_and_padding(spark):
    unmapped = spark.createDataFrame([("plc412", 7), ("PLC5 ", 3), (" ", 1), (None, 2), ("PLC10", 4)], "plc_name string, ticks long")
    mapping = spark.createDataFrame([("Pump 01", "PLC0412 "), ("Pump 01", "PLC0412 "), ("Saw", "PLC412"), ("Saw", "PLC05"), ("Saw", "  "), ("Saw", None), (None, "PLC10"), ("Saw", "PLC1")], MAPPING_DDL)
    metadata = spark.createDataFrame([(t, None, None, None) for t in ("pump 1", "PUMP 1", "saw", "saw", None)], METADATA_DDL)
    assert sorted(map(tuple, mapping_repairs(unmapped, metadata, mapping).collect())) == [
        ("PLC5 ", "PLC05", "Saw", "saw", 3, 1),
        ("plc412", "PLC0412 ", "Pump 01", "PUMP 1", 7, 2),
        ("plc412", "PLC0412 ", "Pump 01", "pump 1", 7, 2),
        ("plc412", "PLC412", "Saw", "saw", 7, 2),
    ]


def test_alike_sensors_are_found_without_comparing_all(spark):
    found = queries.alike_sensors(spark, data_dir("sf0.001"))
    cols, expected = duckdb_rows(data_dir("sf0.001"), duckdb_sql.ALIKE_SENSORS_SQL)
    assert found.columns == cols
    exact = {r[:-1]: r[-1] for r in expected}
    got = {tuple(r)[:-1]: r[-1] for r in found.collect()}
    assert len(got) == found.count() and len(set(got) & set(exact)) >= 0.9 * len(exact)
    assert all(abs(value - exact.get(pair, 0.95)) < 1e-9 for pair, value in got.items())


def test_gaps_of_decades_are_no_shapes(spark):
    # A reset clock leaves gaps of 26 years in these series.
    for r in queries.alike_sensors(spark, data_dir("odd")).collect():
        assert (r.site_name_a, r.plc_name_a) != (r.site_name_b, r.plc_name_b)
        assert r.hour_ts.year == 2026 and 0.95 <= r.correlation < 1 + 1e-9


def test_alike_sensors_on_invented_shapes(spark):
    start = datetime(2026, 3, 14, 13)
    wave = [round(1000 * math.sin(i / 7)) for i in range(60)]
    series = {
        ("S", "P1", "U", "I", "a"): wave,
        ("S", "P1", "U", "I", "same controller"): wave,
        ("S", "P2", "U", "I", None): [3 * v + 50 for v in wave],
        ("S", "P3", "U", "I", "opposite"): [-v for v in wave],
        ("S", None, "U", "I", "flat"): [5] * 60,
        ("S", "P4", "U", "I", "short"): wave[:59],
        # Two of three minutes are missing, so the hour is filled more than observed.
        ("S", "P5", "U", "I", "thin"): [v if i % 3 == 0 or i == 59 else None for i, v in enumerate(wave)],
    }
    rows = [(*key, start + timedelta(minutes=i), v) for key, values in series.items() for i, v in enumerate(values) if v is not None]
    buckets = spark.createDataFrame(rows, ", ".join(f"{c} STRING" for c in KEY) + ", round_ts TIMESTAMP, avg_value INT")
    found = alike_sensors(buckets)
    pairs = sorted((r.reading_attribute_a, r.plc_name_a, r.plc_name_b, r.hour_ts) for r in found.collect())
    assert pairs == [("a", "P1", "P2", start), ("same controller", "P1", "P2", start)]
    assert alike_sensors(buckets.limit(0)).count() == 0
