"""Order statistics of any stretch of a sequence, for many stretches at once."""

import numpy as np


class Ranks:
    """A wavelet matrix: the values' ranks are split bit by bit, so a question about a stretch takes one step a bit.

    Stretches are arrays of positions ``left`` (inclusive) and ``right`` (exclusive). ``weights`` make a value count
    several times in ``total_up_to``.
    """

    def __init__(self, values, weights=None):
        self.values, codes = np.unique(values, return_inverse=True)
        weights = np.ones(len(codes), dtype=np.int64) if weights is None else np.asarray(weights)
        self.levels = []
        for bit in reversed(range(max(1, int(len(self.values)).bit_length()))):
            one = (codes >> bit & 1).astype(bool)
            sums = np.concatenate([[0], np.cumsum(np.where(one, 0, weights))])
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~one)]), sums))
            codes, weights = (np.concatenate([x[~one], x[one]]) for x in (codes, weights))

    def nth(self, left, right, n):
        """The value with ``n`` smaller or equal ones before it in the sorted stretch; each must have more than ``n``."""
        code = np.zeros(len(n), dtype=np.int64)
        for bit, zeros, _ in self.levels:
            low, high = zeros[left], zeros[right]
            up = n >= high - low
            code |= up.astype(np.int64) << bit
            n = np.where(up, n - (high - low), n)
            left = np.where(up, zeros[-1] + left - low, low)
            right = np.where(up, zeros[-1] + right - high, high)
        return self.values[code]

    def total_up_to(self, left, right, value):
        """How much weight of each stretch is at or below ``value``."""
        limit = np.searchsorted(self.values, value, side="right")
        total = np.zeros(len(limit), dtype=np.int64)
        for bit, zeros, sums in self.levels:
            up = (limit >> bit & 1).astype(bool)
            total += np.where(up, sums[right] - sums[left], 0)
            low, high = zeros[left], zeros[right]
            left = np.where(up, zeros[-1] + left - low, low)
            right = np.where(up, zeros[-1] + right - high, high)
        return total
