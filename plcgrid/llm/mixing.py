"""Sampling sources to target weights by entropy balancing.

Each source has a target, in words. Among all rates at which documents could
be taken so that every target is met, entropy balancing picks those that
change the corpus least. A change to a document counts in proportion to its
words, divided by the logarithm of their number, so long documents give way a
little more than short ones. The rates then have the form exp(multiplier of
the source * log(1 + words)), up to a limit. The multipliers solve a convex
dual problem by Newton's method. Each of its steps sums up the whole corpus in
parallel, and they end when all targets are met.

Rates are rounded into whole copies along each source's documents from long to
short: a document gets what the running sum of the rates gains there, rounded.
The words taken then miss the target by half the longest document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plcgrid.llm.ranking import Ranks, row_values, shuffled, text_key
from plcgrid.llm.storage import saved

# Weights that sources take in turn, ordered by name with null last.
WEIGHTS = (5, 2, 1)

# The most often that a source, and a document, is taken.
MAX_COPIES = 3

# The share of its target by which a source's words may miss it before rounding.
TOLERANCE = 1e-9

# Multipliers lie between these: at the lower one hardly a word is taken, at the higher one every document with a word reaches the limit.
LOWEST, HIGHEST = -64.0, 2.0

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source_size`` and ``target`` of each ``source`` from rows of ``source`` and ``size``.

    Targets share the sum of all sizes by weight. None is above
    :data:`MAX_COPIES` times its source's size; what is cut off goes to the
    others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Keys of named sources begin with "=" and the null source's is empty.
    turn = F.row_number().over(Window.orderBy(F.col("source") == "", "source")) - 1
    weighted = sources.withColumn("weight", F.array(*map(F.lit, WEIGHTS))[(turn % len(WEIGHTS)).cast("int")])
    # With sources in the order in which they reach their limit, the level that
    # the rest share is the largest one that respects the next source's limit.
    limit = MAX_COPIES * F.col("source_size")
    rest = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cut = F.sum(limit).over(everything) - F.sum(limit).over(rest)
    level = (F.sum("source_size").over(everything) - cut) / F.sum("weight").over(rest)
    levels = weighted.withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least(limit.cast("double"), common * F.col("weight")).alias("target"))


def _rate(multiplier: str) -> Column:
    """How often a document of ``size`` words is taken; one without words is taken once."""
    return F.least(F.exp(F.col(multiplier) * F.log1p("size")), F.lit(float(MAX_COPIES)))


def multipliers(lengths: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's ``multiplier`` to ``targets``; ``lengths`` counts documents (``n``) by ``source`` and ``size``.

    A Newton step on the logarithm of the words taken that would leave the
    interval in which the solution lies is replaced by halving the interval.
    """
    full = F.col("target") >= MAX_COPIES * F.col("source_size")
    start = F.when(full, HIGHEST).otherwise(0.0)
    state = targets.withColumns({"multiplier": start, "low": F.lit(LOWEST), "high": F.lit(HIGHEST)})
    words, rate = F.col("n") * F.col("size"), _rate("multiplier")
    error = F.col("taken") / F.greatest("target", F.lit(1.0)) - F.when(F.col("target") > 0, 1.0).otherwise(0.0)
    m, low, high = F.col("multiplier"), F.col("low"), F.col("high")
    step = m - F.log(F.col("taken") / F.col("target")) * F.try_divide("taken", "slope")
    while True:
        state = saved(state, "multipliers")
        sums = lengths.join(state.select("source", "multiplier"), "source").groupBy("source").agg(
            F.sum(words * rate).alias("taken"), F.sum(F.when(rate < MAX_COPIES, words * rate * F.log1p("size")).otherwise(0.0)).alias("slope")
        )
        tried = saved(state.join(sums, "source").withColumn("error", error), "tried")
        if (tried.agg(F.max(F.abs("error"))).first()[0] or 0.0) <= TOLERANCE:
            return state.drop("low", "high")
        tried = tried.withColumns({"low": F.when(F.col("error") < 0, m).otherwise(low), "high": F.when(F.col("error") > 0, m).otherwise(high)})
        inside = (step > low) & (step < high)
        moved = F.when(F.abs("error") <= TOLERANCE, m).when(inside, step).otherwise((low + high) / 2)
        state = tried.withColumn("multiplier", moved).select(*state.columns)


def _copies_by_size(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How many copies the documents of each source and size get together."""
    lengths = saved(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "lengths")
    solved = lengths.join(multipliers(lengths, saved(targets, "targets")), "source")
    falling = Window.partitionBy("source").orderBy(F.desc("size"))
    upto = F.round(F.sum(F.col("n") * _rate("multiplier")).over(falling.rowsBetween(Window.unboundedPreceding, Window.currentRow))).cast("long")
    summed = solved.withColumn("upto", upto)
    copies = F.col("upto") - F.coalesce(F.lag("upto").over(falling), F.lit(0))
    return summed.select("source", "size", "source_size", "target", "n", F.least(copies, MAX_COPIES * F.col("n")).alias("copies"))


def mixture(docs: DataFrame, source: str = "source", seed: int = 11) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is the number of words of ``text``, 0 for null. Documents of one
    source and size get equally many copies or one more, by a seeded hash of
    the row. The result is the same in every run and for any input order.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text_key(source).alias("source"), size.alias("size"), shuffled(seed, *row_values(docs)).alias("u"))
    slim = saved(rows.select("source", "size", "u"), "sizes")
    copies = saved(_copies_by_size(slim, source_targets(slim)), "copies")

    group = F.concat_ws(" ", F.col("size").cast("string"), F.col("source")).alias("group")
    ranks = Ranks(slim.select(group, "u"), "group", "u", slim.count())
    ranked = ranks.add(rows.select("row", "size", group, "u"), "rank", "n")
    shares = copies.select(group, "source_size", "target", F.expr("copies div n").alias("each"), (F.col("copies") % F.col("n")).alias("more"))
    extra = (F.col("rank") < F.col("more")).cast("long")
    return ranked.join(shares, "group").select("row", "size", "source_size", "target", (F.col("each") + extra).alias("copies"))


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mixture takes them, with their columns."""
    return mixture(docs).where("copies > 0").withColumn("_", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
