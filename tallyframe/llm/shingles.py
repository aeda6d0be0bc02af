"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

# Odd multipliers and their use: powers of BASE place a byte in its word, WORDS a word in its shingle.
BASE = 0x9E3779B97F4A7C15
WORDS = np.array([pow(0xC2B2AE3D27D4EB4F, k + 1, 1 << 64) for k in range(64)], dtype=np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Shingler:
    """Hashes the distinct ``size``-word shingles of texts.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer words is
    one shingle as a whole; a text without words has none.
    """

    def __init__(self, size: int) -> None:
        self._size = size
        self._bytes = mixed(np.arange(1, 257, dtype=np.uint64))
        self._grow(1 << 16)

    def _grow(self, length: int) -> None:
        inverse = pow(BASE, -1, 1 << 64)
        with np.errstate(over="ignore"):
            self._powers = np.cumprod(np.full(length, BASE, np.uint64))
            self._inverses = np.cumprod(np.full(length, inverse, np.uint64))

    def hashes(self, text: bytes) -> np.ndarray:
        """The sorted distinct shingle hashes of a text in UTF-8."""
        raw = np.frombuffer(text.lower(), np.uint8)
        if len(raw) > len(self._powers):
            self._grow(2 * len(raw))
        blank = np.concatenate([[True], SPACE[raw], [True]])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        first, after = edges[::2], edges[1::2]
        if not len(first):
            return np.zeros(0, np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self._bytes[raw] * self._powers[: len(raw)])])
        words = mixed((sums[after] - sums[first]) * self._inverses[first])
        size = min(self._size, len(words))
        total = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            total += words[k : len(words) - size + k + 1] * WORDS[k]
        return np.unique(mixed(total))
