"""Intermediate tables in the cluster's shared folder.

A table written there outlives any executor and cuts the lineage of what
reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plcgrid.session import run_dir

# The most ids or checksums, of up to 32 bytes, that are sent to every executor at once.
MAX_BROADCAST_KEYS = 2_000_000


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_keys(df: DataFrame, label: str) -> DataFrame:
    """:func:`saved` for a list of ids or checksums that picks rows of a wide table.

    The list is marked for broadcast if it has at most
    :data:`MAX_BROADCAST_KEYS` rows, so the wide table isn't shuffled. A
    longer one is joined by shuffling both.
    """
    keys = saved(df, label)
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
