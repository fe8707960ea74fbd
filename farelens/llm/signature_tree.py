"""Finding similar sets with a signature tree.

The leaves hold a few sets each.  Every node has the OR of its sets' token bitmaps and the range of
their sizes.  A pair of nodes is followed down only if the largest overlap that these allow could still
make two of their sets similar.
"""

from __future__ import annotations

import numpy as np

LEAF_SETS = 16
CHILDREN = 4
BITMAP_BYTES = 1 << 24  # for all sets of a tree
PAIRS_AT_ONCE = 1 << 14


def _levels(bitmaps: np.ndarray, sizes: np.ndarray, slack: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Bitmap, smallest size, largest size and slack of all nodes, from the leaves to the root."""
    levels, step = [(bitmaps, sizes, sizes, slack)], LEAF_SETS
    while len(levels[-1][0]) > 1:
        below = levels[-1]
        first = np.arange(0, len(below[0]), step)
        levels.append(tuple(combine.reduceat(part, first) for combine, part in
                            zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), below, strict=True)))
        step = CHILDREN
    return levels


def _possible(level: tuple[np.ndarray, ...], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of nodes may hold sets of a Jaccard similarity of ``percent`` or more."""
    bitmaps, low, high, slack = level
    overlap = np.concatenate([np.bitwise_count(bitmaps[left[k : k + PAIRS_AT_ONCE]] & bitmaps[right[k : k + PAIRS_AT_ONCE]])
                              .sum(axis=1, dtype=np.int64) for k in range(0, max(len(left), 1), PAIRS_AT_ONCE)])
    # tokens that share a bit count once in the bitmap; the slack makes up for that
    overlap = np.minimum(overlap + np.minimum(slack[left], slack[right]), np.minimum(high[left], high[right]))
    sizes = low[left] + low[right]
    ratio = 100 * np.minimum(high[left], high[right]) >= percent * np.maximum(low[left], low[right])
    return ratio & ((100 + percent) * overlap >= percent * sizes)


def _children(pairs: tuple[np.ndarray, np.ndarray], count: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children (left up to right) of the given pairs of nodes."""
    offset = np.arange(step)
    left = (pairs[0] * step)[:, None, None] + offset[:, None]
    right = (pairs[1] * step)[:, None, None] + offset
    left, right = (side.ravel() for side in np.broadcast_arrays(left, right))
    inside = (left <= right) & (right < count)
    return left[inside], right[inside]


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A group number for each of ``sets`` (sorted, without repeats, none empty): similar sets share one.

    Two sets are similar if their intersection has at least ``percent`` of the size of their union; groups
    are what such pairs connect.  Pairs that are connected already are not compared.
    """
    sizes = np.array([len(tokens) for tokens in sets], np.int64)
    order = np.lexsort(([tokens[0] for tokens in sets], sizes))
    sets, sizes = [sets[i] for i in order], sizes[order]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1  # others can't be in any intersection
    number = (np.cumsum(common) - 1)[token[common[token]]]
    owner = owner[common[token]]
    width = max(64, min(1 << int(common.sum()).bit_length(), 8 * (BITMAP_BYTES // len(sets)) // 64 * 64))
    bits = np.zeros((len(sets), width // 8), np.uint8)
    np.bitwise_or.at(bits, (owner, number % width // 8), np.uint8(1) << (number % 8).astype(np.uint8))
    bitmaps = bits.view(np.uint64)
    held = np.bincount(owner, minlength=len(sets)) - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

    levels = _levels(bitmaps, sizes, held)
    pairs = (np.zeros(1, np.int64), np.zeros(1, np.int64))
    for height in range(len(levels) - 1, 1, -1):
        pairs = _children(pairs, len(levels[height - 1][0]), CHILDREN)
        possible = _possible(levels[height - 1], *pairs, percent)
        pairs = pairs[0][possible], pairs[1][possible]

    group = np.arange(len(sets))
    for k in np.argsort(pairs[1] - pairs[0], kind="stable"):  # neighbours first: they connect most
        left, right = _children((pairs[0][k : k + 1], pairs[1][k : k + 1]), len(sets), LEAF_SETS)
        apart = group[left] != group[right]
        left, right = left[apart], right[apart]
        if not len(left):
            continue
        possible = _possible(levels[0], left, right, percent)
        for i, j in zip(left[possible].tolist(), right[possible].tolist(), strict=True):
            if group[i] == group[j]:
                continue
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * overlap >= percent * (sizes[i] + sizes[j] - overlap):
                group[group == group[j]] = group[i]
    return group[np.argsort(order)]
