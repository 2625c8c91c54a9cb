"""CSV and text sinks.

Writers pass their settings to ``DataFrameWriter``; the destination is
resolved once per write and returned. Blanks are kept on write (Spark's CSV
writer trims them by default), so a written folder reads back unchanged
under :data:`plcgrid.sources.csv.ROUND_TRIP_READ_OPTIONS`.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Save modes a sink accepts.
SAVE_MODES = ("overwrite", "append", "ignore", "errorifexists")

# Writer settings that keep every text exactly as it is.
ROUND_TRIP_WRITE_OPTIONS = {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def check_mode(mode: str) -> str:
    if mode not in SAVE_MODES:
        raise ValueError(f"save mode must be one of {SAVE_MODES}, got {mode!r}")
    return mode


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False, **options
) -> str:
    """Write ``df`` as a CSV folder; ``single_file`` gives exactly one data file.

    The single-file layout shuffles every row into one task
    (``repartition(1)``), so the upstream plan keeps its parallelism and only
    the final write is serial. Keep it for outputs one machine can write.
    """
    check_mode(mode)
    opts = {**ROUND_TRIP_WRITE_OPTIONS, **{k: _text(v) for k, v in options.items()}}
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**opts).csv(path)
    return path


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite", **options) -> str:
    """CSV folder with a header line; overwrites by default."""
    opts = {"header": "true", **options}
    return write_csv(df, path, mode, **opts)


def sink_single_file(df: DataFrame, path: str, mode: str = "overwrite", **options) -> str:
    """CSV folder with a header that holds exactly one data file."""
    opts = {"header": "true", **options}
    return write_csv(df, path, mode, single_file=True, **opts)


def sink_save_mode(df: DataFrame, path: str, mode: str = "overwrite", **options) -> str:
    """CSV write honouring ``mode``: overwrite, append, ignore or errorifexists."""
    return write_csv(df, path, check_mode(mode), **options)


def resolve_destination(path: str, name: str | None = None, with_timestamp: bool = False) -> str:
    """Versioned destination: ``path/name``, ``path/<epoch millis>.csv`` or ``path``."""
    if not with_timestamp:
        return path
    suffix = name if name else f"{int(time.time() * 1000)}.csv"
    return f"{path.rstrip('/')}/{suffix}"


def sink_versioned(
    df: DataFrame,
    path: str,
    name: str | None = None,
    with_timestamp: bool = True,
    mode: str = "overwrite",
    **options,
) -> str:
    """Write under a versioned name inside ``path``; returns the destination."""
    destination = resolve_destination(path, name, with_timestamp)
    write_csv(df, destination, mode, **options)
    return destination


def text_sink_per_record(df: DataFrame, path: str, col: str | None = None, mode: str = "overwrite") -> str:
    """Write one text line per row, each in its own file.

    ``maxRecordsPerFile=1`` makes every task roll to a new file after each
    record, so the write stays parallel and needs no row count up front.
    """
    check_mode(mode)
    line = df.select(F.col(col or df.columns[0]).alias("value"))
    line.write.mode(mode).option("maxRecordsPerFile", 1).text(path)
    return path
