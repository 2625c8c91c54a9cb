"""Benchmark passages in training texts.

The windows of consecutive words of every benchmark item form a hash set that
is broadcast. Each text's windows are looked up in it where the text is read,
so only hits are shuffled; a hit counts once its words have been compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plcgrid.llm.storage import saved, saved_keys

WINDOW = 13

# A text is contaminated if at least one word in this many is part of a hit.
MAX_CLEAN_RATIO = 20

# Characters of benchmark windows that are broadcast at once; more are looked up in several passes.
BROADCAST_CHARS = 50_000_000

# Words that a window is looked up by; all of it is compared where they match.
ANCHOR = 5

# A-Z become a-z, and every other ASCII character that is no digit or letter a blank.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words(text: str) -> Column:
    """The runs of letters and digits of a text column after lower-casing A-Z; none for null."""
    spaced = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), UPPER + BETWEEN, LOWER + " " * len(BETWEEN))
    return F.array_remove(F.split(spaced, " "), "")


def _hash_from(at: Column, size: int) -> Column:
    """The hash of up to ``size`` words from place ``at`` on."""
    return F.xxhash64(*[F.get("words", at + i) for i in range(size)])


def _windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct window with the hash of its first words and the items that have it; a short item is one window."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - WINDOW + 1))
    each = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW))).alias("window"))
    return each.groupBy("window").agg(F.collect_set("item").alias("items")).withColumn("hash", F.xxhash64(F.slice("window", 1, ANCHOR)))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each distinct text of ``docs`` with a benchmark window: ``text_md5``, ``n_hit`` (words inside hits) and ``items``.

    Null and empty texts on either side hit nothing. Items without an id count as one with an empty id.
    """
    known = saved(_windows(benchmark), "windows")
    size = known.agg(F.sum(F.length(F.array_join("window", " "))).alias("chars"), F.collect_set(F.least(F.size("window"), F.lit(ANCHOR))).alias("anchors")).first()
    passes = 1 + (size.chars or 0) // BROADCAST_CHARS
    texts = docs.select(F.md5(F.col("text").cast("string")).alias("text_md5"), words("text").alias("words"))
    hashes = [_hash_from(F.col("at"), n) for n in sorted(size.anchors) or [ANCHOR]]
    # The outer form gives no row a match that the inner one wouldn't, and keeps Spark from cutting the words twice.
    looked = texts.select("text_md5", "words", F.posexplode_outer("words").alias("at", "word"))
    looked = looked.withColumn("hash", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes)))
    found = None
    for i in range(passes):
        part = F.broadcast(known if passes == 1 else known.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == i))
        same = F.slice("words", F.col("at") + 1, F.size("window")) == F.col("window")
        hits = looked.join(part, "hash").where(same).select("text_md5", "at", F.size("window").alias("n"), "items")
        found = hits if found is None else found.unionByName(hits)
    inside = F.flatten(F.transform(F.collect_set(F.struct("at", "n")), lambda s: F.sequence(s["at"], s["at"] + s["n"] - 1)))
    return found.groupBy("text_md5").agg(
        F.size(F.array_distinct(inside)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` of each row of ``docs``; equal texts get equal results."""
    hits = saved(benchmark_hits(docs, benchmark), "hits")
    rows = docs.select("doc_id", F.size(words("text")).cast("long").alias("n_words"), F.md5(F.col("text").cast("string")).alias("text_md5"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    bad = (n_hit > 0) & (MAX_CLEAN_RATIO * n_hit >= F.col("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(hits, "text_md5", "left").select("doc_id", "n_words", n_hit.alias("n_hit"), items.alias("items"), bad.alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with all their columns."""
    hits = benchmark_hits(docs, benchmark)
    counted = docs.select(F.md5(F.col("text").cast("string")).alias("text_md5"), F.size(words("text")).alias("n_words"))
    counted = counted.join(saved_keys(hits, "hits"), "text_md5").where(MAX_CLEAN_RATIO * F.col("n_hit") >= F.col("n_words"))
    bad = saved_keys(counted.select("text_md5").distinct(), "contaminated")
    return docs.join(bad, F.md5(docs["text"].cast("string")) == bad["text_md5"], "left_anti")
