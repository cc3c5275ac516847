"""Words of many texts as NumPy arrays, hashed straight from Arrow's UTF-8 buffers.

Words are maximal runs of bytes that are not separators. A word's hash is a polynomial in
its bytes modulo 2**64, taken from prefix sums, so no Python object is made per word.
Runs of words (shingles, windows) are hashed the same way from their words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, (2, 256), np.uint64)


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            inverse = np.uint64(pow(int(_BASE), -1, 2**64))
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, inverse)], dtype=np.uint64)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each span, independent of its place."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """All words of some consecutive texts.

    ``first`` holds, per text, the index of its first word (one more entry at the end);
    ``starts`` and ``ends`` are byte offsets into ``data``.
    """

    data: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self, lane: int = 0) -> np.ndarray:
        """A 64-bit hash of each word; another lane gives an independent one."""
        return _spans(_BYTE_VALUES[lane][self.data], self.starts, self.ends)

    def runs(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of n words inside one text, in order."""
        if len(hashes) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        lengths = np.diff(self.first)
        fits = np.ones(len(hashes), bool)
        for back in range(1, n):  # the last n - 1 words of a text start no run
            ends = self.first[1:][lengths >= back] - back
            fits[ends] = False
        at = np.flatnonzero(fits)
        return at, _spans(hashes, at, at + n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each text (null counts as empty) and the UTF-8 bytes of all."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return offsets - offsets[0], np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]


def split_words(texts: pa.Array, separators: np.ndarray, lower: bool = False, alone: np.ndarray | None = None) -> Words:
    """Words of each text (null counts as empty); lower folds A-Z only. Each byte in alone is a word of its own."""
    offsets, data = text_bytes(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    if alone is not None:
        single = alone[data]
        opens[:-1] |= single
        closes[:-1] |= single
        opens[1:] |= single & inside[1:]
        closes[:-2] |= single[1:] & inside[:-2]
    bounds = offsets[1:-1]  # a text's end also ends its last word
    opens[bounds] = inside[bounds]
    bounds = bounds[bounds > 0]
    closes[bounds - 1] = inside[bounds - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, np.searchsorted(starts, offsets), starts, ends)


def separator_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` bytes (a longer text comes alone)."""
    import pyarrow.compute as pc

    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield start, stop
        start, done = stop, int(ends[stop - 1])
