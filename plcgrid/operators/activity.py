"""When controllers were sending, and what state each reading was taken in.

Both jobs cut time into cells first, so that neither the readings of a busy
controller nor those of a controller without a name are sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plcgrid.functions.columns import INPUT_TYPES, KEY, epoch_seconds, floor_time, is_numeric_text, with_tag_parts
from plcgrid.operators.readings import kept_readings, validate_readings

# Seconds in a cell of :func:`state_at_reading`.
STATE_CELL = 60


def running_periods(raw: DataFrame, silence_seconds: int = 600) -> DataFrame:
    """Periods of activity per controller: a new one starts after more than ``silence_seconds`` without a reading.

    Readings in one cell of that length always share a period. They are
    aggregated per tag text and cell before anything is shuffled, and only
    first and last times are compared. Null controller names form a group.
    """
    valid = validate_readings(raw, "drop").where(is_numeric_text("value"))
    cells = valid.groupBy("name", floor_time("reading_date", max(1, silence_seconds)).alias("cell")).agg(
        F.min("reading_date").alias("first"), F.max("reading_date").alias("last"), F.count(F.lit(1)).alias("n")
    )
    cells = with_tag_parts(cells).where(F.col("reading_type").isin(*INPUT_TYPES)).withColumn("cell", epoch_seconds("cell"))
    of_controller = Window.partitionBy("plc_name").orderBy("cell")
    to_now = of_controller.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.min("first").over(of_controller.rangeBetween(0, 0))
    before = F.max("last").over(of_controller.rangeBetween(Window.unboundedPreceding, -1))
    starts = before.isNull() | (epoch_seconds(first) - epoch_seconds(before) > silence_seconds)
    begun = cells.withColumn("_start", F.when(starts, first)).withColumn("started_at", F.max("_start").over(to_now))
    periods = begun.groupBy("plc_name", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("readings"), F.count_distinct(F.struct(*KEY)).alias("series")
    )
    seconds = epoch_seconds("ended_at") - epoch_seconds("started_at")
    return periods.select("plc_name", "started_at", "ended_at", seconds.alias("seconds"), "readings", "series")


def state_at_reading(raw: DataFrame) -> DataFrame:
    """Every analog reading with the newest digital state of its controller, at or before its time.

    Of states at one moment, that of the greatest input and value counts.
    Readings without an earlier state, site or controller name have a null
    state. A state that holds on into later cells is handed to each of them as
    a row of its own, so a cell is complete in itself.
    """
    where = ("site_name", "plc_name")
    analog = tuple(t for t in INPUT_TYPES if t != "D1")
    inputs, readings = (
        kept_readings(raw, "drop", types=types).withColumn("cell", floor_time("reading_date", STATE_CELL))
        for types in (("D1",), analog)
    )
    named = F.col("site_name").isNotNull() & F.col("plc_name").isNotNull()
    state = F.struct("reading_date", "sub_system_name", "reading_attribute", "value_int")
    states = (
        inputs.where(named & F.col("value_int").isNotNull())
        .groupBy(*where, "cell", "reading_date")
        .agg(F.max(state).alias("state"))
    )

    in_time = Window.partitionBy(*where).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    newest = states.select(*where, "cell", "state").unionByName(
        readings.where(named).select(*where, "cell").distinct(), allowMissingColumns=True
    )
    newest = newest.groupBy(*where, "cell").agg(F.max("state").alias("state")).withColumn("state", F.max("state").over(in_time))
    carried = newest.where("state IS NOT NULL").withColumn("reading_date", F.col("cell"))

    columns = (*KEY, "reading_date", "value")
    rows = readings.select(*columns, "cell", F.lit(True).alias("_reading"))
    rows = rows.unionByName(states.unionByName(carried), allowMissingColumns=True)
    so_far = Window.partitionBy(*where, "cell").orderBy("reading_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("state", F.max("state").over(so_far)).where("_reading").select(
        *columns,
        F.col("state.value_int").alias("state"),
        F.col("state.reading_date").alias("state_at"),
        F.col("state.sub_system_name").alias("state_sub_system_name"),
        F.col("state.reading_attribute").alias("state_attribute"),
    )
