"""The language of texts, by a small convolutional network over their bytes.

Texts are cut into windows of equal length. Every byte becomes a vector;
filters that are two, three and four bytes wide slide over a window, and each
reports its strongest response. A softmax over these responses gives the
window's languages, and the mean over all windows of a text, by their length,
gives the text's. All filters are stored at the largest width, so a batch of
windows takes one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plcgrid.llm.storage import saved
from plcgrid.llm.words import LOWER, Block, blocks

# Bytes in a window, and windows handled at once.
WINDOW = 256
BATCH = 128

# Widths of the filters, how many there are of each, and numbers per byte.
WIDTHS = (2, 3, 4)
FILTERS = 16
DEPTH = 8

# The most documents that a network is trained on, shared by the languages.
MAX_TRAINING_DOCS = 6_000

# Passages drawn from each training document, their shortest length, passes over them and learning rate.
PASSAGES = 4
MIN_PASSAGE = 16
EPOCHS = 6
RATE = 0.01

# The language of texts without a letter.
UNKNOWN = "und"


class Network(NamedTuple):
    """Languages in the order of the outputs, and the weights: bytes, filters, their bias, outputs, their bias."""

    languages: list[str]
    weights: list[np.ndarray]


def _windows(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Lower-case windows that begin at ``starts``, with zeros behind their ``lengths`` bytes and a filter's width more."""
    place = np.arange(WINDOW + max(WIDTHS) - 1)
    at = np.minimum(starts[:, None] + place, max(len(data) - 1, 0))
    return np.where(place < lengths[:, None], LOWER[data[at]] if len(data) else 0, 0).astype(np.uint8)


def _patches(weights: list[np.ndarray], windows: np.ndarray) -> np.ndarray:
    """The vectors under the filters at every place of every window."""
    vectors = weights[0][windows].reshape(len(windows), -1)
    views = np.lib.stride_tricks.sliding_window_view(vectors, max(WIDTHS) * DEPTH, axis=1)[:, ::DEPTH]
    return np.ascontiguousarray(views)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _filter_mask() -> np.ndarray:
    """Which weights of the filters lie within their width."""
    width = np.repeat(WIDTHS, FILTERS)
    return (np.arange(max(WIDTHS) * DEPTH)[:, None] < width * DEPTH).astype(np.float32)


def _fit(windows: np.ndarray, labels: np.ndarray, n_languages: int) -> list[np.ndarray]:
    """Weights after :data:`EPOCHS` passes of Adam over shuffled batches; the same in every run."""
    rng = np.random.default_rng(0)
    mask = _filter_mask()
    n_filters = mask.shape[1]
    shapes = [(256, DEPTH), mask.shape, (n_filters,), (n_filters, n_languages), (n_languages,)]
    scales = [0.5, len(mask) ** -0.5, 0, n_filters**-0.5, 0]
    weights = [(rng.standard_normal(shape) * scale).astype(np.float32) for shape, scale in zip(shapes, scales)]
    weights[1] *= mask
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    steps, total = 0, EPOCHS * -(-len(windows) // BATCH)
    for _ in range(EPOCHS):
        for at in np.array_split(rng.permutation(len(windows)), -(-len(windows) // BATCH)):
            x, row = windows[at], np.arange(len(at))
            patches = _patches(weights, x)
            answers = patches @ weights[1]
            place = answers.argmax(1)
            found = np.maximum(np.take_along_axis(answers, place[:, None], 1)[:, 0] + weights[2], 0)
            error = _softmax(found @ weights[3] + weights[4])
            error[row, labels[at]] -= 1
            error /= len(at)
            # Only the place of a filter's strongest response learns.
            back = (error @ weights[3].T) * (found > 0)
            strongest = patches[row[:, None], place]
            to_bytes = np.zeros_like(weights[0])
            under = x[row[:, None, None], place[:, :, None] + np.arange(max(WIDTHS))]
            np.add.at(to_bytes, under, (back[:, :, None] * weights[1].T).reshape(*under.shape, DEPTH))
            slopes = [to_bytes, np.einsum("rf,rfp->pf", back, strongest) * mask, back.sum(0), found.T @ error, error.sum(0)]
            steps += 1
            rate = RATE * (1 - (steps - 1) / total)
            for w, m, s, g in zip(weights, means, squares, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9**steps)) / (np.sqrt(s / (1 - 0.999**steps)) + 1e-8)
    return weights


def _passages(text: str, rank: int) -> list[np.ndarray]:
    """Windows on passages of random place and length, so that short texts are learned too."""
    data = np.frombuffer(text.encode(), np.uint8)
    rng = np.random.default_rng(rank & 0xFFFFFFFF)
    lengths = np.minimum(rng.integers(MIN_PASSAGE, WINDOW, PASSAGES, endpoint=True), len(data))
    return _windows(data, rng.integers(0, len(data) - lengths, endpoint=True), lengths)


def _chosen_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*[batch[c].to_pylist() for c in ("text", "lang", "rank")], strict=True)
        found = [(lang, rank, _passages(text, rank).tobytes()) for text, lang, rank in rows]
        columns = zip(*found) if found else ([], [], [])
        yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.int64(), pa.binary()))], ["lang", "rank", "windows"])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> Network:
    """A network that tells the values of ``lang`` from ``text``.

    Rows without a language or without a letter aren't used. Every language
    gets an equal share of ``max_docs``; of a language with more documents,
    about its share is chosen by a hash of the text and its id, the same ones in
    every run. Without any row the network knows no language.
    """
    rows = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"), F.xxhash64("text", "doc_id").alias("rank"))
    rows = rows.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = saved(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "languages")
    languages = sorted(r.lang for r in counts.select("lang").collect())
    if not languages:
        return Network([], [])
    share = F.lit(max(1, max_docs // len(languages))) / F.col("n")
    picked = rows.join(F.broadcast(counts), "lang").where(F.pmod("rank", F.lit(1_000_003)) < share * 1_000_003)
    passages = picked.select("text", "lang", "rank").mapInArrow(_chosen_passages, "lang string, rank long, windows binary")
    # At most about max_docs rows of a kilobyte each.
    found = sorted(tuple(r) for r in passages.collect())
    windows = np.frombuffer(b"".join(w for *_, w in found), np.uint8).reshape(len(found) * PASSAGES, -1)
    labels = np.repeat([languages.index(lang) for lang, *_ in found], PASSAGES).astype(np.int64)
    return Network(languages, _fit(windows, labels, len(languages)) if len(found) else [])


def _likeness(network: Network, block: Block) -> np.ndarray:
    """For each text of a block, the mean share of each language over its windows, by their length."""
    size = np.diff(block.offsets)
    number = -(-size // WINDOW)
    text = np.repeat(np.arange(len(size)), number)
    skip = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * WINDOW
    lengths = np.minimum(size[text] - skip, WINDOW)
    likeness = np.zeros((len(size), len(network.languages)))
    for lo in range(0, len(text), BATCH):
        part = slice(lo, lo + BATCH)
        windows = _windows(block.data, (block.offsets[text] + skip)[part], lengths[part])
        _, filters, bias, outputs, constant = network.weights
        found = np.maximum((_patches(network.weights, windows) @ filters).max(1) + bias, 0)
        np.add.at(likeness, text[part], _softmax(found @ outputs + constant) * lengths[part, None])
    return likeness / np.maximum(size, 1)[:, None]


def languages(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's share, 0 to 1) of each row's whole ``text``.

    Texts that are null or hold no letter get :data:`UNKNOWN` and score 0, and
    so do all texts if the network knows no language. Only the text decides:
    equal texts get equal results.
    """

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(network.languages)
        for batch in batches:
            for block in blocks(batch["text"]):
                likeness = _likeness(network, block)
                columns = [pa.array(names[likeness.argmax(1)], pa.string()), pa.array(np.minimum(likeness.max(1), 1.0))]
                yield pa.record_batch([batch["doc_id"][block.lo : block.hi], batch["letters"][block.lo : block.hi], *columns], ["doc_id", "letters", "lang_pred", "score"])

    letters = has_letter(F.col("text").cast("string"))
    rows = docs.select("doc_id", F.when(letters, F.col("text").cast("string")).alias("text"), letters.alias("letters"))
    if not network.weights:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = rows.mapInArrow(named, f"doc_id {dict(rows.dtypes)['doc_id']}, letters boolean, lang_pred string, score double")
    known = lambda value, other: F.when(F.col("letters"), value).otherwise(other)
    return found.select("doc_id", known(F.col("lang_pred"), F.lit(UNKNOWN)).alias("lang_pred"), known(F.col("score"), F.lit(0.0)).alias("score"))
