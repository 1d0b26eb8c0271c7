"""An FM-index over a sequence of word numbers, with all queries answered at once by numpy.

The index is the Burrows-Wheeler transform of the sequence in a wavelet matrix.
A phrase is found by backward search, one symbol rank a word; where it stands is
read by walking back to the next row whose suffix position was sampled.
"""

from __future__ import annotations

import numpy as np

#: Every so many suffix positions, one is kept.
SAMPLE = 16


class _Bits:
    """A bit vector with the number of ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts
        self.zeros = len(bits) - int(counts.sum())

    def rank(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix positions in sorted order, by doubling the length that is compared."""
    n = len(symbols)
    bits = (n + 1).bit_length()
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    step = 1
    order = np.argsort(rank, kind="stable")
    while n and int(rank.max()) < n - 1:
        key = rank << bits
        key[: n - step] |= rank[step:] + 1
        if 3 * bits < 64:  # the position fits beside the key, and plain values sort fastest
            both = np.sort((key << bits) | np.arange(n))
            order, key = both & ((1 << bits) - 1), both >> bits
        else:
            order = np.argsort(key, kind="stable")
            key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        step *= 2
    return order


class FMIndex:
    """Finds phrases in ``symbols``, non-negative numbers of which 0 stands only at the end."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        last = symbols[order - 1]
        self.size = len(symbols)
        self.levels = []
        for level in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (last >> level) & 1 == 1
            self.levels.append((level, _Bits(ones)))
            last = np.concatenate([last[~ones], last[ones]])
        kinds = np.arange(int(symbols.max()) + 1)
        smaller = np.cumsum(np.bincount(symbols, minlength=len(kinds))) - np.bincount(symbols, minlength=len(kinds))
        self.shift = smaller - self._down(kinds, np.zeros(len(kinds), np.int64))
        kept = order % SAMPLE == 0
        self.sampled, self.positions = _Bits(kept), order[kept]

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where rows before ``at`` with this symbol end in the lowest level."""
        for level, bits in self.levels:
            ones = bits.rank(at)
            at = np.where((symbol >> level) & 1 == 1, bits.zeros + ones, at - ones)
        return at

    def _back(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that begins one symbol earlier."""
        symbol = np.zeros(len(row), np.int64)
        for level, bits in self.levels:
            one, ones = bits.get(row), bits.rank(row)
            symbol |= one.astype(np.int64) << level
            row = np.where(one, bits.zeros + ones, row - ones)
        return self.shift[symbol] + row

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, position)`` of every occurrence; ``phrases`` has one phrase a row, its words first."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        left = np.arange(len(phrases))
        for back in range(phrases.shape[1] if len(phrases) else 0):
            now = left[lengths[left] > back]
            word = phrases[now, lengths[now] - 1 - back]
            known = word < len(self.shift)
            high[now[~known]] = low[now[~known]]
            now, word = now[known], word[known]
            low[now] = self.shift[word] + self._down(word, low[now])
            high[now] = self.shift[word] + self._down(word, high[now])
            left = left[low[left] < high[left]]
        count = (high - low)[left]
        phrase = np.repeat(left, count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low[left], count)
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        out, walked, left = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(left):
            here = self.sampled.get(row)
            out[left[here]] = self.positions[self.sampled.rank(row[here])] + walked
            left, row = left[~here], self._back(row[~here])
            walked += 1
        return out
