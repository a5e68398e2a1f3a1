"""Hashes of substrings and word shingles, computed for a whole text at once with numpy."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_rng = np.random.default_rng(20240229)
_BYTE_VALUES, OTHER_BYTE_VALUES = _rng.integers(1, 1 << 63, (2, 256), np.uint64)
_BASE, _STEP = (int(v) | 1 for v in _rng.integers(1, 1 << 63, 2, np.uint64))
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base², ... modulo 2^64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class PrefixHashes:
    """Hashes of any substrings of some bytes, from one pass over them."""

    def __init__(self, data: np.ndarray, table: np.ndarray = _BYTE_VALUES):
        global _UP, _DOWN
        if len(data) >= len(_UP):
            _UP, _DOWN = _powers(_BASE, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * _UP[:len(data)], dtype=np.uint64, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each substring from start to end."""
        # a difference of prefix sums, moved to the start of the data
        return mix((self._sums[ends] - self._sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """A 64-bit hash of every substring of ``size`` bytes; there must be one."""
        count = len(self._sums) - size
        return mix((self._sums[size:] - self._sums[:count]) * _DOWN[:count] + np.uint64(size))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, with A to Z in lower case; words are split at ASCII white space."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return PrefixHashes(data).of(edges[::2], edges[1::2])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all sequences of ``size`` words.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    span = min(size, len(words))
    rolled = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        rolled = mix(rolled * np.uint64(_STEP) + words[k:len(words) - span + 1 + k])
    return np.unique(rolled)
