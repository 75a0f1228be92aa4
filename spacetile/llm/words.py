"""Words of many texts at once, as numpy arrays over Arrow's own buffers.

A word is a run of characters other than the ASCII white space characters
(space and code points 9 to 13), or other than all ASCII characters but letters
and digits. Words are told apart by a 64-bit hash of their bytes, so counting,
comparing and joining them needs no strings. The hash is the same on every
machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is handled on its own.
BLOCK_BYTES = 1 << 20

#: Bytes between words: ASCII white space, or every ASCII character that is no letter or digit.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
MARKS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GAPS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words of a block of texts, in order. Row ``i`` owns the words ``rows[i]:rows[i + 1]``."""

    data: np.ndarray  # the texts' bytes, joined
    offsets: np.ndarray  # of each text in data
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    def owners(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finishing steps of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split texts into (first row, bytes, offsets) of about ``most`` bytes; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        own = offsets[first : last + 1]
        yield first, data[own[0] : own[-1]], own - own[0]
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True, between: np.ndarray = SPACE) -> Words:
    """The words of joined texts, parted by the bytes ``between``; with ``lower``, A to Z hash as a to z."""
    n = len(data)
    word = ~between[data]
    new_row = np.zeros(n + 1, bool)
    new_row[offsets] = True
    before = np.zeros(n, bool)
    before[1:] = word[:-1]
    starts = np.flatnonzero(word & (~before | new_row[:n]))
    after = np.zeros(n, bool)
    after[:-1] = word[1:]
    ends = np.flatnonzero(word & (~after | new_row[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _VALUES)[data] * _powers_of(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, n + 1)[starts])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words within a row.

    A row with fewer words gives its whole sequence as one run, a row without words none.
    """
    counts = np.diff(words.rows)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + words.rows[:-1][owner]
    left = np.minimum(counts[owner], size)
    sums = left.astype(np.uint64)
    for k in range(size):
        here = np.minimum(at + k, len(words.hashes) - 1) if len(at) else at
        sums += np.where(k < left, words.hashes[here] * _GAPS[k], np.uint64(0))
    return owner, mix(sums)


def sequence_hashes(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``starts[i]:ends[i]`` of words, the same wherever the run stands."""
    n = len(words.hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * _powers_of(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, n + 1)[starts] + (ends - starts).astype(np.uint64))
