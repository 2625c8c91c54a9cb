"""Word, symbol and repetition counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plcgrid.llm.words import SPACED, Block, blocks, cut, mix, windows

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IN_LINE = np.arange(256) != 10
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))
# Bytes that begin a character and are no white space.
_WORD_CHAR = SPACED & ((np.arange(256) & 0xC0) != 0x80)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _of_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))


def _counts(block: Block) -> list[np.ndarray]:
    n = len(block.offsets) - 1
    words = cut(block, lower=False)
    n_words = np.diff(words.first)

    lines = cut(block, _IN_LINE, lower=False)
    spaced = np.concatenate([[0], np.cumsum(SPACED[block.data])])
    full = spaced[lines.ends] > spaced[lines.starts]
    text = np.repeat(np.arange(n), np.diff(lines.first))[full]
    _, first = np.unique(_of_text(lines.hashes[full], text), return_index=True)
    n_dup_lines = np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)

    text = np.repeat(np.arange(n), n_words)
    whole = np.flatnonzero(np.arange(len(text)) + REPEAT_WINDOW <= words.first[1:][text])
    runs = _of_text(windows(words.hashes, REPEAT_WINDOW)[whole], text[whole])
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    marks = np.zeros(len(text) + REPEAT_WINDOW, np.int64)
    marks[REPEAT_WINDOW + whole[times[which] > 1]] = 1
    marks = np.cumsum(marks)
    repeated = marks[REPEAT_WINDOW:] > marks[:-REPEAT_WINDOW]
    return [
        n_words,
        _per_text(_WORD_CHAR[block.data], block.offsets),
        _per_text(_IS_SYMBOL[block.data], block.offsets),
        n_dup_lines,
        _per_text(repeated, words.first),
    ]


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_counts(block) for block in blocks(batch["text"])]
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * len(COUNTS)
        kept = [(name, batch[name]) for name in batch.schema.names if name != "text"]
        yield pa.record_batch([x for _, x in kept] + [pa.array(x) for x in columns], [name for name, _ in kept] + list(COUNTS))


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and these counts of each row's whole ``text``.

    ``n_words`` (runs without white space), ``word_chars`` (characters in
    them), ``n_symbols`` (characters of :data:`SYMBOLS`), ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words``
    (words in runs of :data:`REPEAT_WINDOW` words that the text has twice or
    more). A null text counts as empty.
    """
    rows = docs.select(*keep, F.col("text").cast("string").alias("text"))
    kinds = [f"`{name}` {kind}" for name, kind in rows.dtypes if name != "text"]
    return rows.mapInArrow(_add_counts, ", ".join(kinds + [f"{name} long" for name in COUNTS]))
