"""Shards that each hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. Ordered by
rank divided by the source's size, all sources run evenly from start to end,
so any stretch holds them in proportion. The order is cut into stretches whose
row counts differ by one at most. A source's own offset below one rank keeps
small sources from meeting in the middle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plcgrid.llm.ranking import Ranks, row_values, shuffled, text_key


def interleaved_shards(docs: DataFrame, shards: int, source: str = "source", seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the place in it, from 0) to every row of ``docs``.

    Columns of these names are replaced. A null source is a source like any
    other. Equal rows are told apart by nothing and may swap places. Any
    order of the input gives the same shards.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    docs = docs.drop("shard", "slot")
    n_rows = docs.count()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text_key(source).alias("source"), shuffled(seed, *row_values(docs)).alias("u"))
    slim = rows.select("source", "u")
    within = Ranks(slim, "source", "u", n_rows)

    def ordered(some: DataFrame) -> DataFrame:
        share = (F.col("rank") + shuffled(seed, "source")) / F.col("total")
        return within.add(some, "rank", "total").withColumn("share", share).withColumn("all", F.lit(0)).drop("u", "rank", "total", "source")

    overall = Ranks(ordered(slim), "all", "share", n_rows)
    placed = overall.add(ordered(rows), "at", "n")
    shard = F.floor(F.col("at") * shards / F.col("n"))
    begin = F.ceil(shard * F.col("n") / shards)
    return placed.select("row.*", shard.cast("int").alias("shard"), (F.col("at") - begin).cast("long").alias("slot"))
