"""Rabin-Karp fingerprints of many spans of one text, from prefix polynomials in NumPy.

Every byte stands for a random 64-bit number, and a text for the polynomial
with these coefficients at a fixed odd base, modulo 2^64.  The values of all
prefixes are one running sum.  The difference of two of them, divided by the
power at the span's start, is the fingerprint of the span alone.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Length of the texts that callers take at a time.
BLOCK = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_NUMBERS = np.random.default_rng(20_480).integers(0, 2**64, (2, 256), np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse; an odd number has one modulo 2^64."""
    steps = np.empty((2, size), np.uint64)
    steps[0], steps[1], steps[:, 0] = _BASE, pow(_BASE, -1, 2**64), 1
    rising, falling = np.multiply.accumulate(steps, axis=1)
    return rising, falling


class Prefixes:
    """The polynomials of all prefixes of ``data``; ``salt`` 0 and 1 give two independent ones."""

    def __init__(self, data: np.ndarray, salt: int = 0):
        rising, self.falling = _powers(max(2 * BLOCK, 1 << len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_NUMBERS[salt][data] * rising[: len(data)], out=self.sums[1:])

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the spans; equal bytes have equal ones."""
        return (self.sums[ends] - self.sums[starts]) * self.falling[starts]
