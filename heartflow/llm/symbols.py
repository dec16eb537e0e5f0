"""Array hashes of words, bytes and runs of them.

A run's hash comes from running sums of the symbols' values times powers of
an odd base, modulo 2**64, so that every run of every length costs a few
array operations.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240611))
LETTERS = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASES = tuple(int(b) | 5 for b in _RANDOM.integers(2**40, 2**62, 2))

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Between words of letters and digits: ASCII without those.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

STRETCH = 1 << 20
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base**i`` for i below ``count``, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        steps = np.full(max(count, 1 << 14), base % 2**64, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:count]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads differences over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Runs:
    """Hashes of runs of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, base: int = BASES[0]) -> None:
        self.back = pow(base, -1, 2**64)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(base, len(values)), out=self.sums[1:])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * powers(self.back, len(self.sums))[starts])

    def every(self, length: int) -> np.ndarray:
        """Of each run of ``length`` values."""
        count = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:count]) * powers(self.back, len(self.sums))[:count])


def word_bounds(data: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes that are no gaps."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~gaps[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each word; long texts are taken in stretches of words."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + STRETCH)))
        a = int(starts[i])
        out[i:j] = Runs(LETTERS[data[a : int(ends[j - 1])]]).at(starts[i:j] - a, ends[i:j] - a)
        i = j
    return out
