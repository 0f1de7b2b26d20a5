"""Vectorised hashing of words, shingles and windows of one document.

Words are maximal runs of bytes other than ASCII white space. All hashes are
64-bit and depend on nothing but the text, so they agree between tasks and runs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Maps A-Z to a-z and leaves all other bytes.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (multiply and xor-shift)."""
    x = values * _MIX
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of the words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Karp-Rabin sums of 64-bit values, from which ``range_hash`` takes any range."""
    # One table of powers serves all texts but the longest.
    size = 1 << max(18, int(len(values)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return sums, down


def range_hash(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end) of the hashed sequence."""
    total, down = sums
    return mix((total[ends] - total[starts]) * down[starts])


def byte_values(data: bytes) -> np.ndarray:
    """One 64-bit value for each byte."""
    return _BYTES[np.frombuffer(data, np.uint8)]


def word_hashes(data: bytes) -> np.ndarray:
    """One hash for each word, in text order."""
    starts, ends = word_bounds(data)
    return range_hash(prefix_sums(byte_values(data)), starts, ends)


def shingles(data: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, A-Z lower-cased.

    A text with fewer words gives its whole word sequence as one shingle; a text
    without words gives none.
    """
    found = word_hashes(data.translate(LOWER))
    if len(found) == 0:
        return found
    width = min(words, len(found))
    sums = prefix_sums(found)
    starts = np.arange(len(found) - width + 1)
    hashes = np.sort(range_hash(sums, starts, starts + width))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]
