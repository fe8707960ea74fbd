"""Words of a text as 64-bit hashes, with numpy over the UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = _rng.integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Words are separated by these bytes: tab to carriage return, and space.
SPACES = bytes(range(9, 14)) + b" "
IS_SPACE = np.isin(np.arange(256), list(SPACES))


def mix(value: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def _place_factors(length: int) -> np.ndarray:
    if length <= len(_PLACE):
        return _PLACE
    return np.concatenate([_PLACE, mix(np.arange(length, dtype=np.uint64)) | np.uint64(1)])


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of ``text``, in order; equal words have equal hashes."""
    data = np.frombuffer(text, np.uint8)
    inside = ~IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    letters = data[inside]
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE[letters] * _place_factors(int(lengths.max()))[place], first))


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` words, in order."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total += words[k : k + count] * _ODD[k]
    return mix(total)
