"""The sensor job: raw readings to regular, machine-enriched series.

:func:`sensor_pipeline` is the whole transformation on DataFrames;
:func:`configured_job` runs it from CSV files to a CSV folder as described
by four I/O descriptors.
"""

from __future__ import annotations

import copy
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plcgrid.functions.columns import DEFAULT_STEP_SECONDS, INPUT_TYPES, KEY, format_time, with_series_parts
from plcgrid.operators.enrich import (
    ENRICHED_COLUMNS,
    MACHINE_COLUMNS,
    broadcast_if_small,
    enrich_readings,
    machine_dimension,
)
from plcgrid.operators.readings import (
    MAPPING_DDL,
    METADATA_DDL,
    READINGS_DDL,
    ON_INVALID,
    conform_schema,
    fail_on_invalid,
    kept_readings,
    series_bucket_sums,
)
from plcgrid.operators.resample import (
    expand_segments,
    grid_rows,
    mean_of_sums,
    series_segments,
)
from plcgrid.session import use_utc


def _means(sums: DataFrame) -> DataFrame:
    return sums.select("series", "round_ts", mean_of_sums(F.col("value_sum"), F.col("value_count")).alias("avg_value"))


def series_buckets(
    raw: DataFrame,
    on_invalid: str = "drop",
    step_seconds: int = DEFAULT_STEP_SECONDS,
    types: tuple[str, ...] = INPUT_TYPES,
) -> DataFrame:
    """Integer mean of every input series per bucket, from raw readings.

    The rows come hash-partitioned on the series key, so windows and
    aggregations over series need no exchange of their own.
    """
    return with_series_parts(_means(series_bucket_sums(raw, on_invalid, step_seconds, types))).repartition(*KEY)


def valued_buckets(
    raw: DataFrame, step_seconds: int = DEFAULT_STEP_SECONDS, types: tuple[str, ...] = INPUT_TYPES
) -> DataFrame:
    """As :func:`series_buckets` with invalid rows dropped, without buckets whose values all overflowed."""
    sums = series_bucket_sums(raw, "drop", step_seconds, types).where("value_count > 0")
    return with_series_parts(_means(sums)).repartition(*KEY)


def _segments(raw: DataFrame, step_seconds: int, types: tuple[str, ...]) -> DataFrame:
    """Segments between the buckets of each series; series are sorted by one text and split afterwards."""
    means = _means(series_bucket_sums(raw, "drop", step_seconds, types))
    return with_series_parts(series_segments(means, step_seconds, ("series",)))


def resample_readings(
    raw: DataFrame,
    on_invalid: str = "drop",
    step_seconds: int = DEFAULT_STEP_SECONDS,
    types: tuple[str, ...] = INPUT_TYPES,
) -> DataFrame:
    """Raw readings to regular series (KEY, ``reading_date``, ``value``), no machine join."""
    raw = conform_schema(raw, READINGS_DDL)
    result = grid_rows(expand_segments(_segments(raw, step_seconds, types), step_seconds), step_seconds)
    return _checked(result, raw, on_invalid)


def _checked(result: DataFrame, raw: DataFrame, on_invalid: str) -> DataFrame:
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, got {on_invalid!r}")
    return fail_on_invalid(result, raw) if on_invalid == "error" else result


def sensor_pipeline(
    raw: DataFrame,
    metadata: DataFrame,
    mapping: DataFrame,
    on_invalid: str = "error",
    step_seconds: int = DEFAULT_STEP_SECONDS,
    types: tuple[str, ...] = INPUT_TYPES,
) -> DataFrame:
    """Regular series of every input sensor, joined to its machines.

    The machine join runs on segment rows (one per bucket) before the ticks
    are exploded, which gives the same rows as joining every tick but
    shuffles buckets instead of ticks and skips interpolating controllers
    that no machine maps to. A dimension within the broadcast bound is
    broadcast, so the bucket rows are not shuffled for the join at all.
    """
    raw = conform_schema(raw, READINGS_DDL)
    metadata = conform_schema(metadata, METADATA_DDL)
    mapping = conform_schema(mapping, MAPPING_DDL)
    segments = _segments(raw, step_seconds, types)
    dimension = broadcast_if_small(machine_dimension(metadata, mapping))
    joined = segments.join(dimension, "plc_name", "inner")
    rows = grid_rows(expand_segments(joined, step_seconds), step_seconds, KEY, MACHINE_COLUMNS)
    return _checked(rows.select(*ENRICHED_COLUMNS), raw, on_invalid)


# ---------------------------------------------------------------------------
# Descriptor-driven job
# ---------------------------------------------------------------------------

# Fields an I/O descriptor may carry.
DESCRIPTOR_FIELDS = (
    "path",
    "settings",
    "schemaDDL",
    "partitions",
    "coalesce",
    "withTimestamp",
    "isStreaming",
    "mode",
    "name",
    "type",
    "schemaName",
)

# Descriptors a job needs.
JOB_IO = ("data", "metadata", "mapping", "output")


def _descriptor(config: Mapping[str, Any], key: str, overrides: Mapping[str, Any] | None) -> dict:
    if key not in config:
        raise ValueError(f"job configuration lacks the {key!r} descriptor")
    spec = dict(copy.deepcopy(config[key]))
    # A per-call override replaces a whole field; settings maps are not merged.
    spec.update(copy.deepcopy(dict(overrides or {})))
    unknown = sorted(set(spec) - set(DESCRIPTOR_FIELDS))
    if unknown:
        raise ValueError(f"unknown keys {unknown} in descriptor {key!r}")
    if "path" not in spec or "settings" not in spec:
        raise ValueError(f"descriptor {key!r} needs 'path' and 'settings'")
    fmt = dict(spec["settings"]).get("format")
    if fmt != "csv":
        raise ValueError(f"descriptor {key!r}: only format 'csv' is supported, got {fmt!r}")
    return spec


def _job_descriptors(config: Mapping[str, Any], overrides: Mapping[str, Mapping[str, Any]] | None) -> dict[str, dict]:
    return {k: _descriptor(config, k, (overrides or {}).get(k)) for k in JOB_IO}


def read_descriptor(spark: SparkSession, spec: Mapping[str, Any]) -> DataFrame:
    """CSV rows of a descriptor: settings pass through, DDL if given, optional repartition.

    With ``isStreaming`` the folder is read as a stream of arriving files,
    which needs ``schemaDDL`` or the setting ``inferSchema``.
    """
    from plcgrid.sources.csv import read_csv, scan_repartition
    from plcgrid.streaming.files import stream_file_source

    options = {k: v for k, v in dict(spec["settings"]).items() if k != "format"}
    if spec.get("isStreaming"):
        infer = str(options.get("inferSchema")).lower() == "true"
        df = stream_file_source(spark, spec["path"], spec.get("schemaDDL"), infer, **options)
    else:
        df = read_csv(spark, spec["path"], spec.get("schemaDDL"), **options)
    if spec.get("partitions"):
        df = scan_repartition(df, int(spec["partitions"]))
    return df


def write_descriptor(df: DataFrame, spec: Mapping[str, Any]) -> str:
    """Write ``df`` as a descriptor says; returns the destination path.

    A stream is appended until all files present have been read. It needs the
    setting ``checkpointLocation``, and the next call continues from there. Its
    folder can't be named after the write time, as each call would fill another.
    """
    from plcgrid.sinks.csv import resolve_destination, write_csv
    from plcgrid.streaming.files import run_to_end, stream_file_sink

    options = {k: v for k, v in dict(spec["settings"]).items() if k != "format"}
    checkpoint = options.pop("checkpointLocation", None)
    if df.isStreaming and (not checkpoint or spec.get("mode", "append") != "append"):
        raise ValueError("a stream needs the setting 'checkpointLocation' and can only be appended")
    if df.isStreaming and spec.get("withTimestamp") and not spec.get("name"):
        raise ValueError("a stream goes on in the same folder: give it a name instead of the write time")
    destination = resolve_destination(spec["path"], spec.get("name"), bool(spec.get("withTimestamp")))
    if df.isStreaming:
        run_to_end(stream_file_sink(df.coalesce(1) if spec.get("coalesce") else df, destination, checkpoint, **options))
        return destination
    write_csv(
        df,
        destination,
        mode=spec.get("mode", "overwrite"),
        single_file=bool(spec.get("coalesce")),
        **options,
    )
    return destination


def configured_job(
    spark: SparkSession,
    config: Mapping[str, Any],
    overrides: Mapping[str, Mapping[str, Any]] | None = None,
    on_invalid: str = "error",
    step_seconds: int = DEFAULT_STEP_SECONDS,
) -> str:
    """Run the sensor job from the ``data``, ``metadata`` and ``mapping`` CSV
    descriptors to the ``output`` descriptor; returns the output path.

    Descriptors are validated (known keys, ``csv`` format) before anything is
    read, and reading times count as UTC. ``overrides`` maps a descriptor name to fields that replace the
    configured ones.
    """
    use_utc(spark)
    specs = _job_descriptors(config, overrides)
    if any(spec.get("isStreaming") for spec in specs.values()):
        raise ValueError("series are resampled in batch: land the stream first, then run the job on what has landed")
    raw = read_descriptor(spark, specs["data"])
    metadata = read_descriptor(spark, specs["metadata"])
    mapping = read_descriptor(spark, specs["mapping"])
    result = sensor_pipeline(raw, metadata, mapping, on_invalid, step_seconds)
    return write_descriptor(result, specs["output"])


def configured_enrichment(
    spark: SparkSession, config: Mapping[str, Any], overrides: Mapping[str, Mapping[str, Any]] | None = None
) -> str:
    """Attach machine metadata to every kept reading, from and to CSV files; returns the output path.

    Takes the descriptors of :func:`configured_job`. With ``isStreaming`` on
    ``data``, files are read as they arrive and the result is appended; each call
    goes on from the output's checkpoint, so no row is lost or repeated. Without
    it the same rows are written in batch. Invalid readings are dropped.
    """
    use_utc(spark)
    specs = _job_descriptors(config, overrides)
    if any(specs[k].get("isStreaming") for k in ("metadata", "mapping")):
        raise ValueError("only the readings can be a stream: the machine tables are read whole")
    raw = conform_schema(read_descriptor(spark, specs["data"]), READINGS_DDL)
    metadata = conform_schema(read_descriptor(spark, specs["metadata"]), METADATA_DDL)
    mapping = conform_schema(read_descriptor(spark, specs["mapping"]), MAPPING_DDL)
    joined = enrich_readings(kept_readings(raw, "drop"), machine_dimension(metadata, mapping))
    return write_descriptor(joined.withColumn("reading_date", format_time("reading_date")), specs["output"])
