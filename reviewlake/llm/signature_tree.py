"""Signature trees: which sets of a group are similar, without comparing all pairs.

A leaf is a set's bitmap of hashed elements and its size.  A node above holds the OR of its
children's bitmaps and the range of their sizes.  Two trees, or one with itself, are walked
together from the top: a pair of nodes is left as soon as its bitmaps and sizes show that no
two sets below them can have enough elements in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reviewlake.llm.words import mix

FANOUT = 8
_LEAST_BITS, _MOST_BITS = 1 << 6, 1 << 14
_WORDS_AT_ONCE = 1 << 20


@dataclass
class _Level:
    bitmaps: np.ndarray
    least: np.ndarray  # sizes
    most: np.ndarray
    hidden: np.ndarray  # elements at most that share a bit with another one of their set
    low: np.ndarray  # labels
    high: np.ndarray

    def above(self) -> _Level:
        at = np.arange(0, len(self.least), FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, at),
            np.minimum.reduceat(self.least, at),
            np.maximum.reduceat(self.most, at),
            np.maximum.reduceat(self.hidden, at),
            np.minimum.reduceat(self.low, at),
            np.maximum.reduceat(self.high, at),
        )


def signature(elements: np.ndarray) -> np.ndarray:
    """Bitmap of a set of uint64 with four to eight bits for each element, as 64-bit words."""
    bits = min(_MOST_BITS, max(_LEAST_BITS, 4 << max(1, len(elements)).bit_length()))
    bitmap = np.zeros(bits, bool)
    bitmap[(mix(elements) & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(bitmap).view(np.uint64)


def _leaves(signatures: list[np.ndarray], words: int, sizes: np.ndarray, labels: np.ndarray) -> _Level:
    """Leaves with bitmaps of ``words`` words; longer ones are folded, which keeps each element's bit."""
    bitmaps = np.stack([s if len(s) == words else s[:words] | s[words:] for s in signatures])
    return _Level(bitmaps, sizes, sizes, sizes - np.bitwise_count(bitmaps).sum(1, dtype=np.int64), labels, labels)


def _pairs(level: _Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of nodes may have similar sets with different labels below them."""
    may = (level.low[a] != level.high[b]) | (level.high[a] != level.low[b])
    may &= (100 * level.most[a] >= percent * level.least[b]) & (100 * level.most[b] >= percent * level.least[a])
    left = np.flatnonzero(may)
    step = max(1, _WORDS_AT_ONCE // level.bitmaps.shape[1])
    for k in range(0, len(left), step):
        part = left[k : k + step]
        x, y = a[part], b[part]
        common = np.bitwise_count(level.bitmaps[x] & level.bitmaps[y]).sum(1, dtype=np.int64) + np.minimum(level.hidden[x], level.hidden[y])
        common = np.minimum(common, np.minimum(level.most[x], level.most[y]))
        may[part] = (100 + percent) * common >= percent * (level.least[x] + level.least[y])
    return may


def candidates(signatures: list[np.ndarray], sizes: np.ndarray, labels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places (the smaller first) that the walk can't rule out.

    ``percent`` must be over 50: similar sets then have bitmaps of the same length, or one twice
    as long as the other, and each length gets its tree.
    """
    length, found = np.array([len(s) for s in signatures]), []
    for words in np.unique(length):
        which = np.flatnonzero((length == words) | (length == 2 * words))
        levels = [_leaves([signatures[i] for i in which], words, sizes[which], labels[which])]
        while len(levels[-1].least) > 1:
            levels.append(levels[-1].above())
        a = b = np.zeros(1, np.int64)
        for level in reversed(levels[:-1]):
            one, other = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
            a, b = (a[:, None] * FANOUT + one).ravel(), (b[:, None] * FANOUT + other).ravel()
            held = (a <= b) & (b < len(level.least))
            a, b = a[held], b[held]
            held = _pairs(level, a, b, percent)
            a, b = a[held], b[held]
        held = (a < b) & ((length[which[a]] == words) | (length[which[b]] == words))
        found.append((which[a[held]], which[b[held]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def spanning_links(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Similar pairs that connect all sets which similar pairs connect, given that sets with the
    same label are connected already.

    Sets are sorted arrays of distinct uint64, none of them empty.  Two are similar if 100
    times their intersection is at least ``percent`` times their union.
    """
    order = np.lexsort(([len(s) for s in sets], [s[0] for s in sets]))  # similar sets lie near each other
    sets, labels = [sets[i] for i in order], np.unique(labels[order], return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    first, second = candidates([signature(s) for s in sets], sizes, labels, percent)
    by_first = np.argsort(first, kind="stable")
    first, second = first[by_first], second[by_first]
    for i, at, end in zip(*np.unique(first, return_index=True), [*np.unique(first, return_index=True)[1][1:], len(first)]):
        others = second[at:end]
        others = others[labels[others] != labels[i]]
        if not len(others):
            continue
        every, size = np.concatenate([sets[j] for j in others]), sizes[others]
        place = np.minimum(np.searchsorted(sets[i], every), len(sets[i]) - 1)
        common = np.add.reduceat((sets[i][place] == every).astype(np.int64), np.cumsum(size) - size)
        for j in others[100 * common >= percent * (sizes[i] + size - common)]:
            if labels[j] != labels[i]:
                labels[labels == labels[j]] = labels[i]
                yield int(order[i]), int(order[j])
