"""Operators that turn raw ``(name, time, value)`` text rows into parsed readings.

All operators are ``DataFrame -> DataFrame`` functions made of built-in
expressions; none of them shuffles. Validation comes in two modes:

* ``"drop"`` removes invalid rows; the ``IS NOT NULL`` part of the check is
  pushed down to the Parquet scan.
* ``"error"`` guards every consumed column with ``raise_error``. Whichever
  column Spark evaluates first for an invalid row fails the task, so the job
  fails even when a later type, value or controller rule would have removed
  that row, and no output is committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plcgrid.functions.columns import (
    DEFAULT_STEP_SECONDS,
    computed_once,
    INPUT_TYPES,
    KEY,
    floor_time,
    has_type,
    format_time as format_time_col,
    is_numeric_text,
    parse_reading_time,
    series_text,
    split_tag_columns,
    truncate_to_int,
    with_tag_parts,
)

# Declared schema of raw readings.
READINGS_DDL = "name STRING, time STRING, value STRING"

# Declared schema of the machine registry.
METADATA_DDL = (
    "machine_type STRING, machine_vendor STRING, machine_serial_number STRING, "
    "machine_production_date STRING"
)

# Declared schema of the controller mapping.
MAPPING_DDL = "machine_type STRING, plc_name STRING"

ON_INVALID = ("error", "drop")

# Buckets of up to so many seconds hold few readings of most tags. Summing them before the shuffle
# would hardly save rows, but fill a task's memory with a group for nearly every reading it scans.
LONGEST_SHORT_STEP = 60


def _schema_of(spark: SparkSession, ddl: str | StructType) -> StructType:
    if isinstance(ddl, StructType):
        return ddl
    return spark.createDataFrame([], ddl).schema


def conform_schema(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Require the declared columns and cast them to their declared types.

    A declared column missing from ``df`` (exact, case-sensitive name) raises
    ``ValueError`` before any row is read. Columns that are not declared are
    kept in place.
    """
    declared = _schema_of(df.sparkSession, schema)
    present = set(df.columns)
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing declared columns {missing}; input has {df.columns}")
    current = {f.name: f.dataType for f in df.schema.fields}
    casts = {
        f.name: F.col(f.name).cast(f.dataType)
        for f in declared.fields
        if current[f.name] != f.dataType
    }
    return df.withColumns(casts) if casts else df


def rejection_reason(
    name: str | Column = "name",
    time: str | Column = "time",
    value: str | Column = "value",
    parsed_time: Column | None = None,
) -> Column:
    """First reason a raw row is invalid, or null for a valid row."""
    name = F.col(name) if isinstance(name, str) else name
    time = F.col(time) if isinstance(time, str) else time
    value = F.col(value) if isinstance(value, str) else value
    ts = parse_reading_time(time) if parsed_time is None else parsed_time
    return (
        F.when(name.isNull(), F.lit("null_name"))
        .when(time.isNull(), F.lit("null_time"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(value.isNull(), F.lit("null_value"))
    )


def validate_readings(raw: DataFrame, on_invalid: str = "error") -> DataFrame:
    """Raw readings plus ``reading_date``, with invalid rows dropped or made fatal.

    Output columns: ``name, time, value, reading_date``.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, got {on_invalid!r}")
    if on_invalid == "drop":
        present = F.col("name").isNotNull() & F.col("value").isNotNull() & F.col("time").isNotNull()
        return (
            raw.where(present)
            .select("name", "time", "value", computed_once(parse_reading_time("time")).alias("reading_date"))
            .where(F.col("reading_date").isNotNull())
        )
    checked = raw.select(
        "name", "time", "value", parse_reading_time("time").alias("_ts")
    ).withColumn("_reason", rejection_reason(parsed_time=F.col("_ts")))
    failure = F.raise_error(
        F.concat_ws(
            "",
            F.lit("invalid reading ("),
            F.col("_reason"),
            F.lit("): name="),
            F.coalesce(F.col("name"), F.lit("<null>")),
            F.lit(", time="),
            F.coalesce(F.col("time"), F.lit("<null>")),
        )
    )
    ok = F.col("_reason").isNull()
    return checked.select(
        F.when(ok, F.col("name")).otherwise(failure).alias("name"),
        F.when(ok, F.col("time")).otherwise(failure).alias("time"),
        F.when(ok, F.col("value")).otherwise(failure).alias("value"),
        F.when(ok, F.col("_ts")).otherwise(failure).alias("reading_date"),
    )


def fail_on_invalid(result: DataFrame, raw: DataFrame) -> DataFrame:
    """``result``, whose evaluation fails if ``raw`` has any invalid reading.

    Adds a branch of no rows that checks every reading. Joins and filters of
    the result itself can't skip it, even where they leave nothing to compute,
    at the price of a second scan of the readings.
    """
    checked = raw.select(F.col("name"), F.col("time"), rejection_reason(parsed_time=parse_reading_time("time")).alias("_reason"))
    text = lambda c: F.coalesce(F.col(c), F.lit("<null>"))
    message = F.concat(F.lit("invalid reading ("), F.col("_reason"), F.lit("): name="), text("name"), F.lit(", time="), text("time"))
    found = checked.where(F.when(F.col("_reason").isNull(), F.lit(False)).otherwise(F.raise_error(message).cast("boolean")))
    return result.unionByName(found.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in result.schema]))


def parse_readings(
    raw: DataFrame,
    on_invalid: str = "error",
    step_seconds: int = DEFAULT_STEP_SECONDS,
    keep_name: bool = False,
) -> DataFrame:
    """Valid raw readings as the five tag parts, reading time, bucket time and value text.

    Columns: KEY, ``reading_date``, ``round_ts``, ``value`` (and ``name`` first
    when ``keep_name``). No type or value filter is applied here.
    """
    valid = validate_readings(raw, on_invalid)
    parted = with_tag_parts(valid, "name", KEY, keep=("name", "reading_date", "value"))
    cols = [F.col("name")] if keep_name else []
    cols += [
        *KEY,
        F.col("reading_date"),
        floor_time("reading_date", step_seconds).alias("round_ts"),
        F.col("value"),
    ]
    return parted.select(*cols)


def parse_time(raw: DataFrame, col: str = "time", out: str = "reading_date") -> DataFrame:
    """``col`` and its parsed timestamp (null when the text is not a valid reading time)."""
    return raw.select(F.col(col), parse_reading_time(col).alias(out))


def split_tag(raw: DataFrame, col: str = "name", fields: tuple[str, ...] = KEY) -> DataFrame:
    """``col`` and its tag parts as ``fields``."""
    return raw.select(F.col(col), *split_tag_columns(col, fields))


def bucket_time(
    raw: DataFrame, col: str = "time", step_seconds: int = DEFAULT_STEP_SECONDS
) -> DataFrame:
    """Rows whose time parses: the text, ``reading_date`` and its floored ``round_ts``."""
    return (
        parse_time(raw, col)
        .where(F.col("reading_date").isNotNull())
        .withColumn("round_ts", floor_time("reading_date", step_seconds))
    )


def format_time(raw: DataFrame, col: str = "time") -> DataFrame:
    """Rows whose time parses: the text and the reading time rendered as output text."""
    return (
        parse_time(raw, col)
        .where(F.col("reading_date").isNotNull())
        .withColumn("reading_date", format_time_col("reading_date"))
    )


def filter_reading_types(
    df: DataFrame, types: tuple[str, ...] = INPUT_TYPES, col: str = "reading_type"
) -> DataFrame:
    """Rows whose reading type is exactly one of ``types``; null types are dropped."""
    return df.where(F.col(col).isin(*types))


def filter_numeric(df: DataFrame, col: str = "value") -> DataFrame:
    """Rows whose ``col`` is wholly a plain decimal number."""
    return df.where(is_numeric_text(col))


def truncate_value(df: DataFrame, col: str = "value", out: str = "value_int") -> DataFrame:
    """Add ``out``: ``col`` cut toward zero to a 32-bit int (null when out of range)."""
    return df.withColumn(out, truncate_to_int(col))


def project_series(df: DataFrame) -> DataFrame:
    """Series columns of parsed readings: KEY, ``reading_date`` and ``value``."""
    return df.select(*KEY, "reading_date", "value")


def tag_bucket_sums(
    raw: DataFrame,
    on_invalid: str = "error",
    step_seconds: int = DEFAULT_STEP_SECONDS,
    types: tuple[str, ...] = INPUT_TYPES,
) -> DataFrame:
    """Per tag text and bucket: sum and count of the truncated values, and rows.

    The first aggregation groups on the raw tag text, so it runs before any
    tag is split; the split and the type rule then run on one row per tag and
    bucket instead of one per reading. Long buckets are summed map-side first;
    for short ones (:data:`LONGEST_SHORT_STEP`) the readings are shuffled as they are. Tags that differ
    only past the fifth token or in delimiters are merged into one series by
    :func:`plcgrid.operators.resample.series_bucket_means`.

    In ``"drop"`` mode a row whose time does not parse is not filtered before
    the aggregation (that would parse every time twice); it lands in a group
    with a null bucket, which the filter after the aggregation removes. That
    filter refers to an aggregate, so the optimizer keeps it, and the tag
    split with it, above the aggregation.

    Columns: KEY, ``name``, ``round_ts``, ``value_sum`` (bigint), ``value_count``
    (non-null values) and ``rows`` (readings, overflowed ones included).
    """
    if on_invalid == "drop":
        present = F.col("name").isNotNull() & F.col("value").isNotNull() & F.col("time").isNotNull()
        checked = raw.where(present).select("name", "value", parse_reading_time("time").alias("reading_date"))
    else:
        checked = validate_readings(raw, on_invalid)
    numeric = checked.where(is_numeric_text("value")).select(
        "name",
        floor_time("reading_date", step_seconds).alias("round_ts"),
        truncate_to_int("value").alias("value_int"),
    )
    if step_seconds <= LONGEST_SHORT_STEP:
        numeric = numeric.repartition("name", "round_ts")
    per_tag = numeric.groupBy("name", "round_ts").agg(
        F.sum(F.col("value_int").cast("long")).alias("value_sum"),
        F.count("value_int").alias("value_count"),
        F.count(F.lit(1)).alias("rows"),
        F.count("round_ts").alias("_dated"),
    )
    tagged = with_tag_parts(per_tag)
    keep = F.when(F.col("_dated") > 0, F.col("reading_type").isin(*types)).otherwise(F.lit(False))
    return tagged.where(keep).select(*KEY, "name", "round_ts", "value_sum", "value_count", "rows")


def series_bucket_sums(
    raw: DataFrame,
    on_invalid: str = "error",
    step_seconds: int = DEFAULT_STEP_SECONDS,
    types: tuple[str, ...] = INPUT_TYPES,
) -> DataFrame:
    """Per series and bucket: sum and count of the truncated values, over all tags of the series.

    As :func:`tag_bucket_sums`, for jobs that need no tag texts: readings of
    other types are dropped before their time is parsed, and one aggregation
    merges the tags too.

    Columns: ``series`` (:func:`plcgrid.functions.columns.series_text`),
    ``round_ts``, ``value_sum`` (bigint) and ``value_count``.
    """
    if on_invalid == "drop":
        present = F.col("name").isNotNull() & F.col("value").isNotNull() & F.col("time").isNotNull()
        checked = filter_numeric(raw.where(present & has_type("name", types))).withColumn("reading_date", parse_reading_time("time"))
    else:
        checked = filter_numeric(validate_readings(raw, on_invalid).where(has_type("name", types)))
    numeric = checked.select(
        series_text("name").alias("series"),
        floor_time("reading_date", step_seconds).alias("round_ts"),
        truncate_to_int("value").alias("value_int"),
    )
    if step_seconds <= LONGEST_SHORT_STEP:
        numeric = numeric.repartition("series", "round_ts")
    sums = numeric.groupBy("series", "round_ts").agg(
        F.sum(F.col("value_int").cast("long")).alias("value_sum"),
        F.count("value_int").alias("value_count"),
        F.count("round_ts").alias("_dated"),
    )
    return sums.where("_dated > 0").drop("_dated")


def kept_readings(
    raw: DataFrame,
    on_invalid: str = "error",
    step_seconds: int = DEFAULT_STEP_SECONDS,
    types: tuple[str, ...] = INPUT_TYPES,
    keep_name: bool = False,
) -> DataFrame:
    """Valid, input-type, numeric readings with ``value_int``: the input of every bucket.

    When invalid rows are dropped, rows of other types or without a number go
    first, before their time is parsed.
    """
    if on_invalid == "drop":
        wanted = filter_numeric(raw.where(has_type("name", types)))
        return truncate_value(filter_reading_types(parse_readings(wanted, on_invalid, step_seconds, keep_name), types))
    parsed = parse_readings(raw, on_invalid, step_seconds, keep_name=keep_name)
    return truncate_value(filter_numeric(filter_reading_types(parsed, types)))
