"""Vectorised word hashing of Arrow text columns.

Texts arrive in Arrow batches; the words of a whole block of texts are cut
and hashed with a few numpy passes over its UTF-8 bytes, so no Python code
runs per word. Two words are the same if their 64-bit hashes are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 19

# Odd 64-bit multipliers of the polynomial hashes and of the final mixing.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1B54A32D192ED03
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Words between white space: any byte but blank and \t to \r.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
# Words of letters and digits: after lower-casing, 0-9, a-z and every non-ASCII character.
ALNUM = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


class Block(NamedTuple):
    """Some consecutive texts of a batch: rows ``lo`` to ``hi``, their bytes, and where each begins."""

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of a block: hash, first and last byte of each, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX[1])
    return x ^ (x >> np.uint64(31))


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``size`` bytes; null texts count as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield Block(lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64, kept for the next block."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def cut(block: Block, kind: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Cut every text of the block into words of the byte class ``kind`` and hash them."""
    data = LOWER[block.data] if lower else block.data
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = kind[data]
    edge = np.zeros(n + 1, bool)
    edge[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(BYTE_BASE, n), out=sums[1:])
    back = _powers_of(pow(BYTE_BASE, -1, 1 << 64), n)
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, block.offsets))


def hash_of(word: str) -> int:
    """The hash that :func:`cut` gives ``word``."""
    block = next(blocks(pa.array([word])))
    return int(cut(block, np.ones(256, bool), lower=False).hashes[0])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, in order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(WORD_BASE) + words[i : i + n]
    return mix(total + np.uint64(size))
