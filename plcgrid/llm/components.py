"""Connected components of a distributed graph by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plcgrid.llm.storage import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = saved(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "star")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    down = saved(down.distinct(), "star")
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has two columns of one ordered type, ``a`` and ``b``. Returns
    ``node`` and ``component``, a row for each node that has a link to another
    one and isn't the smallest of its component. Rounds end when the edges no
    longer change; a component of n nodes takes about log(n) of them. Minima
    are combined before each shuffle and joins can be split, so a node may have
    any number of links. No edges give an empty result; null ends and
    self-links are ignored.
    """
    stars, mark = edges.select("a", "b").where("a != b").distinct(), None
    while True:
        stars = saved(_small_star(_large_star(stars)), "edges")
        seen = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = seen
