"""Every table query against its DuckDB statement, as a multiset of rows."""

from __future__ import annotations

import pytest

from plcgrid.plans import duckdb_sql, queries

from .compare import diff, duckdb_rows, same
from .conftest import data_dir

# Queries whose grid spans decades on the odd tables (readings from a reset
# clock give 26-year gaps, hundreds of millions of ticks): compared on the
# small scale only, and by laws in test_laws.py.
GRID_QUERIES = {
    "enriched_sensor_series",
    "resample_series",
    "resample_series_minute",
    "time_grid",
    "interpolate_linear",
    "round_value",
}


def _check(spark, folder, name):
    df = getattr(queries, name)(spark, folder)
    cols, expected = duckdb_rows(folder, duckdb_sql.STATEMENTS[name])
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols
    assert same(got, expected), diff(got, expected)


@pytest.mark.parametrize("name", sorted(duckdb_sql.STATEMENTS))
def test_small_scale(spark, name):
    _check(spark, data_dir("sf0.001"), name)


@pytest.mark.parametrize("name", sorted(set(duckdb_sql.STATEMENTS) - GRID_QUERIES))
def test_odd_rows(spark, name):
    _check(spark, data_dir("odd"), name)
