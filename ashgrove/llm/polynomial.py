"""Position-independent 64-bit hashes of any part of a byte array, in bulk.

The hash of bytes i to j is the sum of table[byte] * BASE**position over them,
divided by BASE**i. One running sum therefore gives the hash of every part by
a subtraction and a multiplication. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit spread over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PartHashes:
    """Hashes of parts of ``data`` (unsigned 8-bit numbers)."""

    _up = _powers(_BASE, 1)
    _down = _powers(_INVERSE, 1)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(PartHashes._up) < n:
            PartHashes._up, PartHashes._down = _powers(_BASE, n), _powers(_INVERSE, n)
        self._sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(_VALUES[data] * self._up[: n - 1], out=self._sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[: len(self._sums)][start])
