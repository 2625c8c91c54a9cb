"""Fill-in-the-middle texts: cut a text in three and move its middle to the end.

A whole block of texts is rearranged at once. The cuts of all texts divide the
block's bytes into pieces. Only where a piece begins does the distance between
a byte's old and new place change, so these changes are written into a
difference array whose running sum gives every byte its distance; one scatter
then builds all outputs. The way back reads the marks in the outputs, finds the
distances in the same way and gathers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plcgrid.llm.words import SPACED, Block, blocks

# Marks before the prefix, the middle and the suffix, in the order of the text. All have three bytes.
MARKS = np.array([list(b"<P>"), list(b"<M>"), list(b"<S>")], np.uint8)
MARK_BYTES = 3

PLAIN, PSM, SPM = FORMS = ("plain", "psm", "spm")

# The places of prefix, middle and suffix in an output of form psm and of form spm.
PLACES = {PSM: (0, 2, 1), SPM: (1, 2, 0)}


def _spread(begins: np.ndarray, distances: np.ndarray, size: int) -> np.ndarray:
    """The distance of each of ``size`` bytes, from the first bytes of all pieces in order and their distances."""
    changes = np.zeros(size + 1, np.int64)
    np.add.at(changes, begins.ravel(), np.diff(distances.ravel(), prepend=0))
    return np.cumsum(changes)[:size]


def _marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks begin in a block of texts, and the text each is in."""
    kinds = np.isin(data[1:-1], MARKS[:, 1])
    at = np.flatnonzero((data[:-2] == MARKS[0, 0]) & kinds & (data[2:] == MARKS[0, 2])) if len(data) > 2 else np.zeros(0, np.int64)
    text = np.searchsorted(offsets, at, "right") - 1
    whole = at + MARK_BYTES <= offsets[text + 1]
    return at[whole], text[whole]


def _places(form: np.ndarray) -> np.ndarray:
    """For each text, the places of its prefix, middle and suffix in the output; a plain text keeps their order."""
    return np.array([(0, 1, 2), PLACES[PSM], PLACES[SPM]])[form]


def _begins(lengths: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where each piece begins in its text if pieces of these lengths stand at these places."""
    placed = np.zeros_like(lengths)
    np.put_along_axis(placed, places, lengths, 1)
    return np.take_along_axis(np.cumsum(placed, 1) - placed, places, 1)


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _rearranged(block: Block, draws: np.ndarray, percent: int, spm_percent: int) -> list[pa.Array]:
    """Number of tokens, form, characters of prefix and middle, and output of every text of the block."""
    data, begin, end = block.data, block.offsets[:-1], block.offsets[1:]
    word = np.append(SPACED[data], False)
    edge = np.zeros(len(data) + 1, bool)
    edge[block.offsets] = True
    token_ends = np.flatnonzero(word[:-1] & (~word[1:] | edge[1:])) + 1
    first = np.searchsorted(token_ends, block.offsets, "right")
    n_words = np.diff(first)
    # White space after the last word is a token of its own.
    n = n_words + ((end > begin) & ~word[end - 1])

    marked = np.bincount(_marks(data, block.offsets)[1], minlength=len(n)) > 0
    plain = (end == begin) | marked | (draws[2] % 100 >= percent)
    form = np.where(plain, 0, np.where(draws[3] % 100 < spm_percent, 2, 1))

    token_ends = np.append(token_ends, 0)
    place = lambda k: np.where(k == 0, begin, np.where(k > n_words, end, token_ends[np.minimum(first[:-1] + k - 1, len(token_ends) - 1)]))
    cuts = np.sort(np.stack([place(draws[0] % (n + 1)), place(draws[1] % (n + 1))]), 0)
    begins = np.stack([begin, *cuts], 1)
    lengths = np.diff(np.column_stack([begins, end]), axis=1)

    mark = np.where(plain, 0, MARK_BYTES)[:, None]
    offsets = block.offsets + np.concatenate([[0], np.cumsum(3 * mark[:, 0])])
    targets = offsets[:-1, None] + _begins(lengths + mark, _places(form)) + mark
    output = np.empty(offsets[-1], np.uint8)
    output[np.arange(len(data)) + _spread(begins, targets - begins, len(data))] = data
    output[(targets[~plain] - MARK_BYTES)[:, :, None] + np.arange(MARK_BYTES)] = MARKS

    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    count = lambda i, j: pa.array((characters[j] - characters[i]).astype(np.int64), mask=plain)
    return [pa.array(n.astype(np.int64)), pa.array(np.array(FORMS)[form]), count(begin, cuts[0]), count(cuts[0], cuts[1]), _strings(output, offsets)]


def _restored(block: Block, form: np.ndarray) -> pa.Array:
    data, n = block.data, len(form)
    at, text = _marks(data, block.offsets)
    moved = form > 0
    at = at[moved[text]]
    if len(at) != 3 * moved.sum() or (np.bincount(text, minlength=n)[moved] != 3).any():
        raise ValueError("a rearranged text must hold its three marks once each")
    # The pieces of each output by place, then in the order of the text.
    sources = np.repeat(block.offsets[:-1, None], 3, 1)
    ends = np.repeat(block.offsets[1:, None], 3, 1)
    sources[~moved, 1:] = ends[~moved, 1:]
    sources[moved] = at.reshape(-1, 3) + MARK_BYTES
    ends[moved, :2] = sources[moved, 1:] - MARK_BYTES
    places = _places(form)
    sources, lengths = np.take_along_axis(sources, places, 1), np.take_along_axis(ends - sources, places, 1)

    offsets = np.concatenate([[0], np.cumsum(lengths.sum(1))])
    begins = offsets[:-1, None] + np.cumsum(lengths, 1) - lengths
    distance = _spread(begins, sources - begins, offsets[-1])
    return _strings(data[np.arange(offsets[-1]) + distance], offsets)


def _draw(digest: Column, i: int) -> Column:
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}")


def fill_in_middle(docs: DataFrame, percent: int = 50, spm_percent: int = 80, seed: int = 42) -> DataFrame:
    """Rearrange the ``text`` of about ``percent`` per cent of the documents, by ``doc_id``.

    A token is a word with the white space before it. Two cuts between tokens,
    drawn by a hash of seed and ``doc_id``, divide a text into prefix, middle
    and suffix. ``output`` is prefix, suffix, middle (form "psm") or, for
    ``spm_percent`` per cent of the rearranged ones, suffix, prefix, middle
    ("spm"), with a mark before each. Other texts stay as they are ("plain"),
    and so do empty texts and those that hold a mark themselves.

    Returns ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``. A null text counts as
    empty and a null id as an empty one; equal rows give equal results, and
    other columns aren't read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), digest.alias("digest"))
    rows = rows.select("doc_id", "text", *[_draw(F.col("digest"), i) for i in range(4)])

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        for batch in batches:
            draws = np.stack([batch[f"draw{i}"].to_numpy() for i in range(4)])
            for block in blocks(batch["text"]):
                columns = _rearranged(block, draws[:, block.lo : block.hi], percent, spm_percent)
                yield pa.record_batch([batch["doc_id"][block.lo : block.hi], *columns], names)

    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(rearranged, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def with_restored(rows: DataFrame) -> DataFrame:
    """Add ``restored``: the text from which each ``output`` of the given ``form`` was made.

    A column of this name is replaced; others stay. Only these two columns are
    read. A null output gives an empty text. A rearranged output that doesn't
    hold its three marks fails the job.
    """
    rows = rows.drop("restored")

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form = np.array([FORMS.index(x) for x in batch["form"].to_pylist()], np.int64)
            for block in blocks(batch["output"]):
                part = batch.slice(block.lo, block.hi - block.lo)
                yield pa.record_batch([*part.columns, _restored(block, form[block.lo : block.hi])], [*part.schema.names, "restored"])

    return rows.mapInArrow(restored, rows.withColumn("restored", F.lit("")).schema)
