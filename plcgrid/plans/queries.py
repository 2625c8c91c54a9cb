"""Ready-made jobs over a folder of the three input tables.

Each function takes a session and a folder holding ``readings.parquet``,
``plc_mapping.parquet`` and ``machine_metadata.parquet`` (reports on late
readings: ``landed_readings.parquet``) and returns a lazy DataFrame. Every job pins the session time zone to UTC first, because
reading times carry no zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plcgrid.operators import activity, alike, condition, forecast, machines, quality, readings, reports, resample
from plcgrid.plans.pipeline import resample_readings, sensor_pipeline, series_buckets, valued_buckets
from plcgrid.session import use_fine_shuffles, use_utc
from plcgrid.sources.csv import read_parquet_table


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_fine_shuffles(use_utc(spark))
    return [read_parquet_table(spark, folder, n) for n in names]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder, "readings")[0]


def _tag_sums(spark: SparkSession, folder: str, step_seconds: int = 5) -> DataFrame:
    return readings.tag_bucket_sums(_raw(spark, folder), "drop", step_seconds)


def _kept(spark: SparkSession, folder: str, step_seconds: int = 5) -> DataFrame:
    return readings.kept_readings(_raw(spark, folder), "drop", step_seconds)


def _buckets(spark: SparkSession, folder: str, step_seconds: int = 5) -> DataFrame:
    return series_buckets(_raw(spark, folder), "drop", step_seconds)


# --- the job ---------------------------------------------------------------


def enriched_sensor_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every input series on a 5-second grid with its machine metadata; invalid rows dropped."""
    raw, metadata, mapping = _tables(spark, folder, "readings", "machine_metadata", "plc_mapping")
    return sensor_pipeline(raw, metadata, mapping, on_invalid="drop")


def enriched_sensor_series_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`enriched_sensor_series`, but any invalid reading fails the job."""
    raw, metadata, mapping = _tables(spark, folder, "readings", "machine_metadata", "plc_mapping")
    return sensor_pipeline(raw, metadata, mapping, on_invalid="error")


def resample_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every input series on a 5-second grid, before any machine join."""
    return resample_readings(_raw(spark, folder), "drop", 5)


def resample_series_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Every input series on a 60-second grid."""
    return resample_readings(_raw(spark, folder), "drop", 60)


# --- parsing steps -----------------------------------------------------------


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Readings checked against the declared three-string schema."""
    return readings.conform_schema(_raw(spark, folder), readings.READINGS_DDL)


def parse_time(spark: SparkSession, folder: str) -> DataFrame:
    return readings.parse_time(_raw(spark, folder))


def split_tag(spark: SparkSession, folder: str) -> DataFrame:
    return readings.split_tag(_raw(spark, folder))


def bucket_time(spark: SparkSession, folder: str) -> DataFrame:
    return readings.bucket_time(_raw(spark, folder))


def truncate_value(spark: SparkSession, folder: str) -> DataFrame:
    numeric = readings.filter_numeric(_raw(spark, folder))
    return readings.truncate_value(numeric).select("value", "value_int")


def filter_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return readings.filter_numeric(_raw(spark, folder))


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    return readings.parse_readings(_raw(spark, folder), on_invalid="drop")


def filter_reading_types(spark: SparkSession, folder: str) -> DataFrame:
    return readings.filter_reading_types(parse_readings(spark, folder))


def project_series(spark: SparkSession, folder: str) -> DataFrame:
    return readings.project_series(parse_readings(spark, folder))


def format_time(spark: SparkSession, folder: str) -> DataFrame:
    return readings.format_time(_raw(spark, folder))


# --- resampling steps --------------------------------------------------------


def bucket_values(spark: SparkSession, folder: str) -> DataFrame:
    return resample.bucket_values(_kept(spark, folder))


def bucket_int_mean(spark: SparkSession, folder: str) -> DataFrame:
    return _buckets(spark, folder)


def series_row_number(spark: SparkSession, folder: str) -> DataFrame:
    return resample.series_row_number(_buckets(spark, folder)).drop("avg_value")


def series_previous_point(spark: SparkSession, folder: str) -> DataFrame:
    return resample.series_previous_point(_buckets(spark, folder))


def time_grid(spark: SparkSession, folder: str) -> DataFrame:
    return resample.time_grid(_buckets(spark, folder))


def interpolate_linear(spark: SparkSession, folder: str) -> DataFrame:
    return resample.interpolate_linear(_buckets(spark, folder))


def round_value(spark: SparkSession, folder: str) -> DataFrame:
    return resample.round_value(resample.interpolate_linear(_buckets(spark, folder)))


# --- joins -------------------------------------------------------------------


# --- data quality ------------------------------------------------------------


def reading_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reading_quarantine(_raw(spark, folder))


def rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rejection_counts(_raw(spark, folder))


def empty_mean_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return quality.empty_mean_buckets(_tag_sums(spark, folder))


def merged_tag_series(spark: SparkSession, folder: str) -> DataFrame:
    return quality.merged_tag_series(_tag_sums(spark, folder))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_readings(_raw(spark, folder))


def corrected_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.corrected_readings(_raw(spark, folder))


def tag_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.tag_dictionary(_raw(spark, folder))


def mapping_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.mapping_conflicts(_tables(spark, folder, "plc_mapping")[0])


def metadata_duplicate_types(spark: SparkSession, folder: str) -> DataFrame:
    return quality.metadata_duplicate_types(_tables(spark, folder, "machine_metadata")[0])


# --- series reports ----------------------------------------------------------


def series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_catalog(_tag_sums(spark, folder))


def series_extent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_extent(_buckets(spark, folder))


def gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gap_report(_buckets(spark, folder))


def longest_gap_per_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.longest_gap_per_series(_buckets(spark, folder))


def latest_value_per_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_value_per_series(_buckets(spark, folder))


def series_value_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest bucket mean of every series, with where each first occurs."""
    return reports.series_value_range(_buckets(spark, folder))


def hourly_bucket_means(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_bucket_means(_tag_sums(spark, folder, 3600))


def controller_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.controller_activity(readings.validate_readings(_raw(spark, folder), "drop"))


def busiest_series_top10(spark: SparkSession, folder: str) -> DataFrame:
    return reports.busiest_series(_tag_sums(spark, folder), 10)


def scan_repartition(spark: SparkSession, folder: str, partitions: int = 16) -> DataFrame:
    """Readings spread over ``partitions`` partitions right after the scan."""
    from plcgrid.sources.csv import scan_repartition as spread

    return spread(_raw(spark, folder), partitions)


def controller_clock_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Controllers whose clock was reset, by reading type."""
    return quality.controller_clock_resets(readings.parse_readings(_raw(spark, folder), "drop"))


# --- condition monitoring ------------------------------------------------------


def digital_state_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """When and how long every digital input kept its state."""
    return condition.digital_state_intervals(valued_buckets(_raw(spark, folder), types=("D1",)))


def sensor_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Moments when a sensor read far outside its own normal range."""
    return condition.sensor_outliers(valued_buckets(_raw(spark, folder)))


def sensor_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors of one controller that move together."""
    return condition.sensor_correlation(valued_buckets(_raw(spark, folder)))


def alarm_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Trips: an outlier, then an input switched off and one switched on, within 15 minutes."""
    return condition.alarm_sequences(valued_buckets(_raw(spark, folder)))


def alike_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors on different controllers whose values rose and fell alike during an hour."""
    return alike.alike_sensors(_buckets(spark, folder, 60))


def sensor_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The next ten minutes of every sensor, learned from its minute means."""
    return forecast.sensor_forecast(valued_buckets(_raw(spark, folder), 60))


# --- activity ------------------------------------------------------------------------


def running_periods(spark: SparkSession, folder: str) -> DataFrame:
    """When each controller was sending, cut by silences of more than 10 minutes."""
    return activity.running_periods(_raw(spark, folder))


def state_at_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Every analog reading with the latest digital state of its controller."""
    return activity.state_at_reading(_raw(spark, folder))


# --- late readings ---------------------------------------------------------------
