"""Exact ranks inside groups of any size.

Rows carry a shuffled position ``u``, evenly spread over 0 to 1. Each group
is cut into cells by it. Cells are counted first, so a row's rank is the rows
in earlier cells plus its place in its own, and no task sorts a whole group.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plcgrid.llm.storage import saved


def row_values(rows: DataFrame) -> list[Column]:
    """All columns, to be hashed; maps, which Spark doesn't hash, as JSON text."""
    return [F.to_json(F.struct(rows[name])) if "map<" in kind else rows[name] for name, kind in rows.dtypes]


def shuffled(seed: int, *columns: str | Column) -> Column:
    """A position from 0 to 1 that depends on the seed and the columns' values only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def text_key(column: str) -> Column:
    """A string without nulls that tells null from every text."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


class Ranks:
    """Counts of ``rows`` by group and cell; :meth:`add` ranks these rows, or wider ones with the same columns."""

    def __init__(self, rows: DataFrame, group: str, position: str, n_rows: int) -> None:
        self.group, self.position, self.cells = group, position, max(1, isqrt(n_rows))
        counts = rows.groupBy(group, self._cell().alias("_cell")).agg(F.count(F.lit(1)).alias("_n"))
        of_group = Window.partitionBy(group)
        before = F.sum("_n").over(of_group.orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
        self.counts = saved(counts.select(group, "_cell", before.alias("_before"), F.sum("_n").over(of_group).alias("_total")), "ranks")

    def _cell(self) -> Column:
        return F.least(F.floor(F.col(self.position) * self.cells), F.lit(self.cells - 1))

    def add(self, rows: DataFrame, rank: str, total: str) -> DataFrame:
        """Add each row's rank from 0 in its group, and the group's size."""
        cell = Window.partitionBy(self.group, "_cell").orderBy(self.position)
        placed = rows.withColumn("_cell", self._cell()).withColumn("_place", F.row_number().over(cell) - 1)
        found = placed.join(self.counts, [self.group, "_cell"])
        return found.withColumns({rank: F.col("_before") + F.col("_place"), total: F.col("_total")}).drop("_cell", "_place", "_before", "_total")
