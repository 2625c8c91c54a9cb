"""Toxic documents: logistic regression on hashed word n-grams, trained by FTRL-proximal.

The features of a text are its distinct words, pairs of neighbours and pairs
with one word between, hashed to :data:`BITS` bits. FTRL-proximal gives every
feature its own learning rate and keeps weights at exactly 0 until there is
evidence, so the model is a short list that is sent to every task. Scoring is
one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plcgrid.llm.storage import saved, saved_keys
from plcgrid.llm.words import ALNUM, Block, blocks, cut, mix

BITS = 18

# Most labelled rows that a model is trained on, most features in them together
# (4 bytes each, held by one task), and passes over them.
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_FEATURES = 100_000_000
EPOCHS = 8

# Per-coordinate learning rate ALPHA / (BETA + sqrt(sum of squared gradients)), and the penalties.
# Chosen by log loss on a part of the training documents.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 20.0, 0.0


class Model(NamedTuple):
    """Bias and the weights of the features that have one; at most 2 ** BITS."""

    bias: float
    features: np.ndarray
    weights: np.ndarray


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The features in a block of texts, and the text each belongs to; repeats stay."""
    words = cut(block, ALNUM)
    text = np.repeat(np.arange(len(block.offsets) - 1), np.diff(words.first))
    found, owner = [words.hashes], [text]
    for gap in (1, 2):
        inside = text[gap:] == text[:-gap]
        pairs = mix(words.hashes[:-gap] * np.uint64(2 * gap + 1) + mix(words.hashes[gap:]))
        found.append(pairs[inside])
        owner.append(text[gap:][inside])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owner)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for block in blocks(batch["text"]):
            found, text = _features(block)
            found = np.unique(text << BITS | found)
            sets += np.split((found & ((1 << BITS) - 1)).astype(np.int32), np.searchsorted(found >> BITS, np.arange(1, len(block.offsets) - 1)))
        yield pa.record_batch([batch["rank"], batch["label"], pa.array(sets, pa.list_(pa.int32()))], ["rank", "label", "features"])


def _ftrl(rows: list[tuple[np.ndarray, float]]) -> np.ndarray:
    """Weights after :data:`EPOCHS` passes over ``rows``; the last one is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    l1 = np.full(len(z), L1)
    l1[-1] = 0

    def weights(at) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for features, label in rows:
            at = np.append(features, len(z) - 1)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope**2
    return weights(slice(None))


def _training_rows(batches: Iterator[pa.RecordBatch], max_features: int) -> Iterator[tuple[np.ndarray, float]]:
    """Features and label of each row, up to the first row that would take them beyond ``max_features``."""
    for batch in batches:
        for features, label in zip(batch["features"], batch["label"].to_pylist(), strict=True):
            max_features -= len(features)
            if max_features < 0:
                return
            yield features.values.to_numpy().copy(), label


def _trained(batches: Iterator[pa.RecordBatch], max_features: int) -> Iterator[pa.RecordBatch]:
    weights = _ftrl(list(_training_rows(batches, max_features)))
    used = np.flatnonzero(weights)
    yield pa.record_batch([pa.array(used), pa.array(weights[used])], ["feature", "weight"])


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the fifth that no model learns from, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, max_features: int = MAX_TRAINING_FEATURES) -> Model:
    """A model of the column ``toxic`` (0 or 1) of ``labels``, from the texts of ``docs`` with the same ``doc_id``.

    Documents that are held out aren't used, nor are null ids and labels. An
    id labelled both ways counts as toxic. Of more than ``max_rows`` labelled
    ids, about that many are chosen by hash, the same ones in every run. Rows are
    learned in the order of a hash, until they hold ``max_features`` together.
    Without any the model scores 0.5.
    """
    known = labels.where("toxic in (0, 1)").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    known = saved(known.where("doc_id is not null"), "labels")
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = saved_keys(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)), "chosen")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    rows = texts.select("text", "label", F.xxhash64("text", "label").alias("rank"))
    features = saved(rows.mapInArrow(_feature_rows, "rank long, label double, features array<int>"), "features")
    weights = features.coalesce(1).sortWithinPartitions("rank").mapInArrow(lambda batches: _trained(batches, max_features), "feature long, weight double").collect()
    bias = sum(x.weight for x in weights if x.feature == 1 << BITS)
    kept = sorted((x.feature, x.weight) for x in weights if x.feature < 1 << BITS)
    return Model(bias, np.array([x for x, _ in kept], np.int64), np.array([w for _, w in kept], np.float64))


def scores(model: Model, column: pa.Array) -> np.ndarray:
    """The probability, for every text, that it is toxic; an empty or null text has the bias alone."""
    weights = np.zeros(1 << BITS)
    weights[model.features] = model.weights
    found = [np.zeros(0)]
    for block in blocks(column):
        features, text = _features(block)
        used = weights[features] != 0
        each = np.unique(text[used] << BITS | features[used])
        sums = np.bincount(each >> BITS, weights[each & ((1 << BITS) - 1)], len(block.offsets) - 1)
        found.append(1 / (1 + np.exp(-np.clip(sums + model.bias, -35, 35))))
    return np.concatenate(found)


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and the ``score`` of each row's whole ``text``, from 0 to 1."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array(scores(model, batch["text"]))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``limit``, with all their columns."""

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(model, batch["text"]) < limit))

    return docs.mapInArrow(filtered, docs.schema)
