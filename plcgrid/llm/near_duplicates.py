"""Near-duplicate documents by MinHash, banding and connected components.

A document's set holds its distinct shingles of five words. Two documents are
linked if their sets have a Jaccard similarity of at least a given share,
:data:`PERCENT` per cent by default; linked documents, directly or through
others, form a group.

1. Every text gives its set size, a digest of the set and band keys from
   universal hash minima; the lower the share, the more bands. Equal sets share one representative, so
   copies cost nothing further on.
2. Each band's bucket links its members to its smallest one. Signatures sort
   out hopeless pairs and the full sets decide on the others.
3. A bucket whose members still lie in several components is compared in
   full, in blocks of bounded size that are spread over tasks. A block returns
   only links that join components, never all of its pairs.

Only step 1's minima are random: a pair at the threshold misses all
bands with a probability of :data:`MAX_MISSES` at most, and its signatures
disagree too much with one below 1e-11.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import ceil, log, log1p, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plcgrid.llm.components import components
from plcgrid.llm.storage import saved, saved_keys
from plcgrid.llm.words import blocks, cut, mix, windows

SHINGLE_WORDS = 5
PERCENT = 85
BAND_ROWS = 5
MAX_MISSES = 5e-7

# Signatures may agree in a share that is so many standard deviations below the threshold.
# At 8 they discard far fewer true links than the bands miss.
DEVIATIONS = 8

# Members of a bucket on either side of a block.
BLOCK_MEMBERS = 256


def band_count(percent: int) -> int:
    """How many bands a pair of this similarity misses with a probability of :data:`MAX_MISSES` at most."""
    if not 0 < percent < 100:
        raise ValueError(f"percent has to be from 1 to 99, not {percent}")
    return ceil(log(MAX_MISSES) / log1p(-((percent / 100) ** BAND_ROWS)))


def min_agreement(percent: int) -> float:
    """The share of hash minima in which a pair of this similarity agrees at least."""
    share = percent / 100
    return share - DEVIATIONS * sqrt(share * (1 - share) / (band_count(percent) * BAND_ROWS))


@cache
def _hashes(bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Parameters of the universal hashes x -> a * x + b modulo 2 ** 64, a odd."""
    seeds = np.random.default_rng(20240601).integers(0, 1 << 63, (2, bands * BAND_ROWS), dtype=np.uint64)
    return seeds[0] * np.uint64(2) + np.uint64(1), seeds[1] * np.uint64(2)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle, no words give none."""
    for block in blocks(column):
        words = cut(block)
        runs = windows(words.hashes, SHINGLE_WORDS)
        for lo, hi in zip(words.first[:-1], words.first[1:], strict=True):
            if hi - lo >= SHINGLE_WORDS:
                yield np.unique(runs[lo : hi - SHINGLE_WORDS + 1])
            else:
                yield windows(words.hashes[lo:hi], int(hi - lo)) if hi > lo else runs[:0]


def minima(shingles: np.ndarray, bands: int) -> np.ndarray:
    """The smallest value of each universal hash over a set that isn't empty."""
    a, b = _hashes(bands)
    least = np.full(len(a), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 512):
        values = a[:, None] * shingles[at : at + 512]
        values += b[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of hash minima; keys of different bands differ."""
    rows = least.reshape(-1, BAND_ROWS).T
    keys = np.arange(rows.shape[1], dtype=np.uint64)
    for row in rows:
        keys = mix(keys * _hashes(rows.shape[1])[0][0] + row)
    return keys.view(np.int64)


def _prints(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            digests.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            bands.append(band_keys(minima(shingles, n_bands)) if len(shingles) else None)
        yield pa.record_batch(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch["text"]))
        signatures = [(minima(x, n_bands) >> np.uint64(32)).astype(np.uint32).view(np.int32) for x in sets]
        yield pa.record_batch(
            [batch["doc_id"], pa.array(signatures, pa.list_(pa.int32())), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))],
            ["node", "signature", "shingles"],
        )


def _similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * common >= percent * (a + b - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose signatures, then whose full sets, are similar enough."""
    for column in ("signature", "shingles"):
        side = lambda end, column=column: sets.select(F.col("node").alias(end), F.col(column).alias(f"_{end}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        if column == "signature":
            same = F.size(F.filter(F.zip_with("_a", "_b", lambda x, y: x == y), lambda x: x))
            pairs = saved(both.where(same >= min_agreement(percent) * F.size("_a")).select("a", "b"), "likely")
        else:
            pairs = both.where(_similar(F.size(F.array_intersect("_a", "_b")), F.size("_a"), F.size("_b"), percent)).select("a", "b")
    return pairs


def _joining_links(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Of one block: links of similar members that join components, at most one fewer than members."""
    sets, sides = members["shingles"].to_numpy(), members["part"].to_numpy()
    sizes = np.array([len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    row, keep = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
    row, column = row[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        lo, hi = np.searchsorted(column, (at, at + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[lo:hi], column[lo:hi] - at] = 1
        common += has @ has.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
    if members["lo"].iat[0] != members["hi"].iat[0]:
        similar &= sides[:, None] != sides
    names, group = np.unique(members["component"].to_numpy(), return_inverse=True)
    above = {i: i for i in range(len(names))}

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = x = above[above[x]]
        return x

    found = []
    a, b = np.nonzero(np.triu(similar & (group[:, None] != group), 1))
    for x, y in np.unique(np.stack([group[a], group[b]], 1), axis=0).tolist():
        if (p := top(x)) != (q := top(y)):
            above[p] = q
            found.append((names[x], names[y]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _rest(members: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that share a bucket, from comparing its members block by block."""
    named = members.where("size > 2").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = saved(named.select("bucket", "size", "node", "component"), "named")
    mixed = named.groupBy("bucket").agg(F.min("component").alias("_lo"), F.max("component").alias("_hi")).where("_lo < _hi")
    parts = F.ceil(F.col("size") / BLOCK_MEMBERS).cast("int")
    dealt = (
        named.join(mixed.select("bucket"), "bucket", "left_semi")
        .withColumn("part", F.pmod(F.hash("node"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("bucket", "node", "component", "part", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"))
        .join(sets.select("node", "shingles"), "node")
    )
    return dealt.groupBy("bucket", "lo", "hi").applyInPandas(lambda block: _joining_links(block, percent), "a long, b long")


def _once(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` with those of the ``repeated`` ids made distinct; the others aren't shuffled."""
    if repeated.isEmpty():
        return rows
    return rows.join(repeated, "doc_id", "left_anti").unionByName(rows.join(repeated, "doc_id", "left_semi").distinct())


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The group of near duplicates, from ``percent`` per cent similarity, that each row of ``docs`` belongs to.

    Reads ``doc_id`` and ``text``; other columns don't matter. Returns a row
    for each row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links, the row's own included) and ``kept``
    (whether that is the row's own). A null or blank text has no shingles and
    is linked with nothing. A row without ``doc_id`` has no ``component_id``,
    links nothing and is kept. Repeated rows get equal results.
    """
    n_bands = band_count(percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = saved(texts.mapInArrow(lambda batches: _prints(batches, n_bands), "doc_id long, n_shingles long, digest binary, bands array<long>"), "prints")
    classes = prints.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node")).where("node is not null")
    classes = saved(classes, "classes")

    # Rows that repeat an id are compared once, or each pair of them would be a link.
    repeated = saved_keys(prints.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    firsts = _once(prints.join(classes.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"], "left_semi"), repeated)
    banded = saved(firsts.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket")), "bands")
    buckets = banded.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("_last"), F.count("node").alias("size"))
    members = saved(banded.join(buckets.where("pivot < _last").drop("_last"), "bucket"), "members")
    wanted = saved_keys(members.select(F.col("node").alias("doc_id")).distinct(), "wanted")
    compared = _once(texts.join(wanted, "doc_id", "left_semi"), repeated)
    sets = saved(compared.mapInArrow(lambda batches: _sets(batches, n_bands), "node long, signature array<int>, shingles array<long>"), "sets")

    links = _confirmed(members.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), sets, percent)
    found = components(links)
    more = _rest(members, found, sets, percent)
    found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    grouped = saved(classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id")), "groups")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    result = prints.drop("bands").join(grouped, "digest", "left").withColumn("component_id", component)
    return result.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: the one with the smallest ``doc_id``.

    Of rows that repeat both ``doc_id`` and ``text`` one stays. Rows without
    ``doc_id`` all stay, and so do all texts of an id that is kept for one.
    """
    groups = near_duplicate_groups(docs, percent).where("doc_id is not null")
    ids = saved(groups.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("kept").alias("rows")), "ids")
    dropped = saved_keys(ids.where("not kept").select("doc_id"), "dropped")
    repeated = saved_keys(ids.where("kept and rows > 1").select("doc_id"), "repeated")
    found = docs.join(dropped, "doc_id", "left_anti")
    several = found.join(repeated, "doc_id", "left_semi")
    several = several.select(F.struct(*[several[c] for c in docs.columns]).alias("row"), F.md5(several["text"].cast("string")).alias("digest"))
    same = Window.partitionBy("row.doc_id", "digest").orderBy("digest")
    several = several.withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*")
    return found.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(several)
