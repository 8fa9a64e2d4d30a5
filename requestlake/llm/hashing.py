"""Hashes of many byte ranges at once, with numpy."""

from __future__ import annotations

import numpy as np

U = np.uint64
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


KEPT_POWERS = 1 << 20
BYTE = mix(np.arange(1, 257, dtype=U))


class Ranges:
    """Hashes of ``data[start:end]`` for arrays of ``start`` and ``end``, from running sums.

    Equal contents have equal hashes wherever they stand.
    """

    _up = _down = np.ones(1, U)  # powers of the base and of its inverse, as far as texts have needed them

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if n > len(Ranges._up):
            size = 1 << n.bit_length()
            grow = lambda f: np.cumprod(np.r_[U(1), np.full(size - 1, f, U)], dtype=U)
            owner = Ranges if size <= KEPT_POWERS else self  # those of a very long text go with it
            owner._up, owner._down = grow(_BASE), grow(_INVERSE)
        self.sums = np.r_[U(0), np.cumsum(BYTE[data] * self._up[: n - 1], dtype=U)]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self._down[start] + (end - start).astype(U))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes."""
        s = self.sums
        return mix((s[width:] - s[:-width]) * self._down[: len(s) - width] + U(width))
