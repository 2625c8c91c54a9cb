"""CSV sources for readings, the machine registry and the controller mapping.

Every reader passes its settings straight to ``DataFrameReader``; nothing is
parsed on the driver. Use a declared schema for large inputs: inference
reads the data an extra time, and reads digit-only keys such as ``007`` as
integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plcgrid.operators.readings import READINGS_DDL

# Text that marks a null field on read. Spark's CSV reader turns a field equal
# to its null text into null, and with the default (empty) null text a quoted
# empty field would become null too. With this marker an unquoted empty field
# still reads as null while a quoted empty field stays an empty string; only
# a field made of exactly one NUL character would also read as null.
NULL_MARKER = "\u0000"

# Reader settings under which a written folder reads back exactly:
# multi-line quoted fields, blanks kept, nulls null and empty strings empty.
ROUND_TRIP_READ_OPTIONS = {
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
}


def read_csv(spark: SparkSession, path, ddl=None, **options) -> DataFrame:
    """``spark.read.csv`` with an optional declared schema and pass-through settings."""
    reader = spark.read.options(**{k: _text(v) for k, v in options.items()})
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.csv(path)


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def csv_scan_schema(spark: SparkSession, path, ddl: str = READINGS_DDL, **options) -> DataFrame:
    """Headerless CSV read with a declared schema; other settings pass through."""
    opts = {"header": "false", **options}
    return read_csv(spark, path, ddl, **opts)


def csv_scan_infer(spark: SparkSession, path, **options) -> DataFrame:
    """CSV with column names from the header and types inferred from the contents."""
    opts = {"header": "true", "inferSchema": "true", **options}
    return read_csv(spark, path, None, **opts)


def csv_scan_drop_malformed(spark: SparkSession, path, ddl=None, **options) -> DataFrame:
    """Header + inference, dropping every line whose field count does not fit the schema.

    The CSV parser only detects a ragged line when it tokenises every column,
    so column pruning of the CSV parser is switched off for this read;
    otherwise a ``count()`` or narrow ``select`` would keep ragged lines.
    """
    opts = {"header": "true", "mode": "DROPMALFORMED", "columnPruning": "false", **options}
    if ddl is None:
        opts.setdefault("inferSchema", "true")
    return read_csv(spark, path, ddl, **opts)


def csv_scan_permissive(spark: SparkSession, path, ddl=None, **options) -> DataFrame:
    """Header + inference, keeping ragged lines: extra fields cut, missing ones null."""
    opts = {"header": "true", "mode": "PERMISSIVE", **options}
    if ddl is None:
        opts.setdefault("inferSchema", "true")
    return read_csv(spark, path, ddl, **opts)


def scan_repartition(df: DataFrame, partitions: int) -> DataFrame:
    """Spread a scan over exactly ``partitions`` partitions, by a hash of whole rows.

    Dealing rows out in turn would sort them by their hash first. Left in the
    order of the scan, neighbours resemble each other and take less space in the shuffle.
    Copies of a row share a partition.
    """
    if partitions < 1:
        raise ValueError("partitions must be positive")
    quoted = ["`" + c.replace("`", "``") + "`" for c in df.columns]
    return df.repartition(partitions, *quoted)


def scan_recursive(
    spark: SparkSession, path, ddl: str = READINGS_DDL, recursive: bool = False, **options
) -> DataFrame:
    """Headerless CSV read of the files directly in ``path``, or at any depth below it when ``recursive``.

    Folders such as ``hour=7`` never add columns.
    """
    opts = {"header": "false", **options, "recursiveFileLookup": "true"}
    found = read_csv(spark, path, ddl, **opts)
    if recursive:
        return found
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    root = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(place).toUri().toString()
    # Spark and Hadoop write the slashes after a scheme without a host differently.
    plain = lambda c: F.regexp_replace(c, "^([a-z0-9]+):/+", "$1:/")
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    return found.where(plain(folder) == plain(F.lit(root.rstrip("/"))))


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
