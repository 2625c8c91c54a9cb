"""Draw the documents that look most like a target text collection: importance resampling.

Runs of words are hashed to buckets. A bucket's gain says how much more common
it is in the target than in the corpus, and a document's weight is the mean
gain of its runs. Drawing the highest weights plus Gumbel noise draws without
replacement, in proportion to the importance.

Weights are whole numbers, summed by bit planes: plane j of a document holds
one bit for each bucket, the j-th bit of how often it occurs there. The gains
are sliced in the same way, positive and negative ones apart. The bits that a
document's plane j and a gain's plane k share count 2 ** (j + k) each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plcgrid.llm.storage import saved, saved_keys
from plcgrid.llm.words import ALNUM, LOWER, Block, blocks, cut, windows

BUCKETS = 10_000

# Gains and noise are logarithms in thousandths.
UNIT = 1000

# Documents whose bit planes are made at once, about 10 KB each.
PLANE_ROWS = 512


def _features(block: Block, run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``run`` words, the text each is in, and the words of every text.

    The checksum of a run is computed once per block, however often it occurs.
    """
    words = cut(block, ALNUM)
    data = LOWER[block.data].tobytes()
    last_word = np.repeat(words.first[1:], np.diff(words.first))
    text = np.repeat(np.arange(len(block.offsets) - 1), np.diff(words.first))
    found, owner = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in range(1, run + 1):
        whole = np.flatnonzero(np.arange(len(text)) + size <= last_word)
        _, one, which = np.unique(windows(words.hashes, size)[whole], return_index=True, return_inverse=True)
        said = (b" ".join(data[words.starts[j] : words.ends[j]] for j in range(i, i + size)) for i in whole[one])
        found.append(np.array([zlib.crc32(x) % buckets for x in said], np.int64)[which])
        owner.append(text[whole])
    return np.concatenate(found), np.concatenate(owner), np.diff(words.first)


def bucket_counts(texts: DataFrame, run: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all rows of ``texts`` fall into each bucket.

    Every task counts all its texts before anything is shuffled, and the
    driver gets one number per bucket.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                counts += np.bincount(_features(block, run, buckets)[0], minlength=buckets)
        yield pa.record_batch([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(counted, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm, in thousandths and rounded down, of how much more common each bucket is in the target; one is added to every count."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(UNIT * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1).view(np.uint64)


def gain_planes(gains: np.ndarray) -> np.ndarray:
    """Bit planes of the positive gains, and after them those of the negative ones."""
    sizes = np.stack([np.maximum(gains, 0), np.maximum(-gains, 0)])
    bits = int(sizes.max(initial=0)).bit_length()
    return np.stack([_packed((sizes >> k & 1).astype(bool)) for k in range(bits)], 1) if bits else np.zeros((2, 0, 0), np.uint64)


def gain_sums(bucket: np.ndarray, text: np.ndarray, texts: int, planes: np.ndarray, buckets: int) -> np.ndarray:
    """The sum of the gains of each text's buckets, exact, from bit planes."""
    sums = np.zeros(texts, np.int64)
    pairs, times = np.unique(text * buckets + bucket, return_counts=True)
    cuts = np.searchsorted(pairs, np.arange(0, texts + PLANE_ROWS, PLANE_ROWS) * buckets)
    for lo, hi in zip(cuts, cuts[1:]):
        for j in range(int(times[lo:hi].max(initial=0)).bit_length()):
            used = pairs[lo:hi][times[lo:hi] >> j & 1 > 0]
            rows, row = np.unique(used // buckets, return_inverse=True)
            bits = np.zeros((len(rows), buckets), bool)
            bits[row, used % buckets] = True
            counts = _packed(bits)
            for sign, side in zip((1, -1), planes):
                for k, gain in enumerate(side):
                    sums[rows] += sign * (np.bitwise_count(counts & gain).sum(1, dtype=np.int64) << (j + k))
    return sums


def importance_weights(docs: DataFrame, gains: np.ndarray, run: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs of words) and ``weight`` (their mean gain, rounded down) of every row.

    A text without words, or null, has weight 0.
    """
    planes, buckets = gain_planes(gains), len(gains)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                bucket, text, words = _features(block, run, buckets)
                n = np.bincount(text, minlength=len(words))
                weight = gain_sums(bucket, text, len(words), planes, buckets) // np.maximum(n, 1)
                columns = [pa.array(x.astype(np.int64)) for x in (words, n, weight)]
                yield pa.record_batch([batch["doc_id"][block.lo : block.hi], *columns], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(weighed, f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, n_features long, weight long")


def _ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank`` from 1 by falling ``score``, then ``doc_id``; rows are sorted in ranges, never all in one task."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.repartitionByRange(tasks, F.desc("score"), F.asc("doc_id")).withColumn("_range", F.spark_partition_id())
    ranges = saved(ranges, "ranges")
    order = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_range", (F.sum("_n").over(order) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(F.desc("score"), "doc_id"))
    return ranges.withColumn("_place", place).join(F.broadcast(before), "_range").withColumn("rank", F.col("_before") + F.col("_place")).drop("_range", "_place", "_before")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, run: int = 1, seed: int = 2024) -> DataFrame:
    """Weigh every document by its likeness to the texts of ``target`` and rank the drawn ones.

    ``score`` is the weight plus noise from a hash of seed and ``doc_id``. Of
    the documents with at least ``min_words`` words, the ``percent`` per cent
    with the highest scores are drawn, rounded down, the smaller id first
    among equal ones; ``rank`` counts them from 1 and is null for all others.
    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of
    each row.

    A null text has no words. A null id is hashed as an empty one and comes
    first among equal scores. Repeated rows count as often as they occur. With
    an empty target all documents still get weights, by rarity in the corpus.
    """
    gains = bucket_gains(bucket_counts(docs, run), bucket_counts(target, run))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-UNIT * F.log(-F.log(share)))
    scored = saved(importance_weights(docs, gains, run).withColumn("score", F.col("weight") + noise), "scores")

    # Scores are whole thousandths, so there are few different ones. Counting them
    # gives the lowest score that is drawn, and only rows from there on are sorted.
    able = F.col("n_words") >= min_words
    counts = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    falling = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    drawn = F.call_function("div", F.sum("n").over(Window.partitionBy()) * percent, F.lit(100))
    levels = counts.select("score", drawn.alias("drawn"), (F.sum("n").over(falling) - F.col("n")).alias("above"))
    lowest = levels.where("above < drawn").agg(F.min("score").alias("score"), F.max("drawn").alias("drawn")).first()

    columns = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if lowest.score is None:
        return scored.select(*columns, unranked)
    near = able & (F.col("score") >= lowest.score)
    rank = F.when(F.col("rank") <= lowest.drawn, F.col("rank")).cast("long").alias("rank")
    return scored.where(~near).select(*columns, unranked).unionByName(_ranked(scored.where(near)).select(*columns, rank))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, run: int = 1, seed: int = 2024) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_ranks` draws, with all their columns.

    Rows with one ``doc_id`` are drawn together if any of them is; rows without an id aren't drawn.
    """
    ranks = importance_ranks(docs, target, percent, min_words, run, seed)
    return docs.join(saved_keys(ranks.where("rank is not null").select("doc_id").distinct(), "drawn"), "doc_id", "left_semi").select(*docs.columns)
