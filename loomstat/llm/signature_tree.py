"""A tree of token bitmaps that finds similar sets without comparing all pairs.

Every set has a bitmap of its tokens.  A node combines the bitmaps below it with OR
and knows the smallest and largest set.  Two nodes can hold a similar pair only if
their sizes fit and their bitmaps share enough bits, so walking the tree against
itself from the top leaves out most pairs unseen.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
PAIRS_AT_ONCE = 1 << 15
#: Bits of all bitmaps of a tree together, at most, unless 256 bits a set are more.
_BITMAP_CELLS = 1 << 27


class _Level:
    """Nodes of one level: bitmaps, size ranges, and how many tokens share a bit with others of their set."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, hidden: np.ndarray):
        self.bits, self.low, self.high, self.hidden = bits, low, high, hidden

    def above(self) -> _Level:
        starts = np.arange(0, len(self.bits), FANOUT)
        return _Level(np.bitwise_or.reduceat(self.bits, starts), np.minimum.reduceat(self.low, starts),
                      np.maximum.reduceat(self.high, starts), np.maximum.reduceat(self.hidden, starts))


class SignatureTree:
    """Sets of distinct 64-bit tokens, given as sorted arrays that are not empty."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = np.argsort(np.array([s[0] for s in sets], np.uint64), kind="stable")  # similar sets often share it
        sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in sets], np.int64)
        room = max(_BITMAP_CELLS // len(sets), 256)
        width = 1 << min(int(self.sizes.max() * 8 + 256).bit_length(), room.bit_length() - 1)
        bits = np.zeros((len(sets), width), np.uint8)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        tokens = np.concatenate(sets)
        bits[owner, (tokens % np.uint64(width)).astype(np.int64)] = 1
        bits = np.packbits(bits, axis=1).view(np.uint64)
        self.levels = [_Level(bits, self.sizes, self.sizes, self.sizes - np.bitwise_count(bits).sum(1, dtype=np.int64))]
        while len(self.levels[-1].bits) > FANOUT:
            self.levels.append(self.levels[-1].above())
        self.known, codes = np.unique(tokens, return_inverse=True)
        self.codes = np.split(codes, np.cumsum(self.sizes)[:-1])

    def _possible(self, level: _Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs may hold two sets that are similar enough."""
        fits = (100 * level.high[a] >= percent * level.low[b]) & (100 * level.high[b] >= percent * level.low[a])
        at = np.flatnonzero(fits)
        a, b = a[at], b[at]
        # tokens behind one bit count as one, so those hidden this way are added
        most = np.bitwise_count(level.bits[a] & level.bits[b]).sum(1, dtype=np.int64) + np.minimum(level.hidden[a], level.hidden[b])
        fits[at] = (100 + percent) * most >= percent * (level.low[a] + level.low[b])
        return fits

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Pairs of sets with a Jaccard similarity of ``percent`` or more that connect all such pairs.

        A pair already connected by earlier links is not compared, nor are nodes whose
        sets are all connected.  Positions are those of the list given.
        """
        group = np.arange(len(self.sizes))
        present = np.zeros(len(self.known), bool)
        found: list[tuple[int, int]] = []
        top = len(self.levels) - 1
        a, b = np.triu_indices(len(self.levels[top].bits))
        stack = [(top, a, b)]
        while stack:
            depth, a, b = stack.pop()
            if len(a) > PAIRS_AT_ONCE:
                stack.append((depth, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
                a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
            starts = np.arange(0, len(group), FANOUT ** depth)
            least, most = np.minimum.reduceat(group, starts), np.maximum.reduceat(group, starts)
            open_ = (least[a] != most[b]) | (least[b] != most[a])
            a, b = a[open_], b[open_]
            fits = self._possible(self.levels[depth], a, b, percent)
            a, b = a[fits], b[fits]
            if depth:
                n = len(self.levels[depth - 1].bits)
                steps = np.arange(FANOUT)
                a, b = np.broadcast_arrays((a[:, None] * FANOUT + steps)[:, :, None], (b[:, None] * FANOUT + steps)[:, None, :])
                below = (a <= b) & (b < n)
                if below.any():
                    stack.append((depth - 1, a[below], b[below]))
                continue
            for one, others in _grouped(a, b):
                others = others[group[others] != group[one]]
                if not len(others):
                    continue
                present[self.codes[one]] = True
                offsets = np.concatenate([[0], np.cumsum(self.sizes[others])[:-1]])
                shared = np.add.reduceat(present[np.concatenate([self.codes[i] for i in others])], offsets, dtype=np.int64)
                present[self.codes[one]] = False
                union = self.sizes[one] + self.sizes[others] - shared
                for other in others[100 * shared >= percent * union].tolist():
                    if group[other] != group[one]:
                        group[group == group[other]] = group[one]
                        found.append((int(self.order[one]), int(self.order[other])))
        return found


def _grouped(a: np.ndarray, b: np.ndarray):
    """Each value of ``a`` with its values of ``b``."""
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    starts = np.flatnonzero(np.r_[True, a[1:] != a[:-1]]) if len(a) else a
    yield from zip(a[starts].tolist(), np.split(b, starts[1:]) if len(a) else [])
