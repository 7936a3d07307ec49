"""An FM-index over runs of small integer symbols, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

_WORD = np.uint64(63)


class _Bits:
    """A bit vector with constant-time counts of the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(len(bits) // 64 + 1, "<u8")
        words.view(np.uint8)[: len(packed)] = packed
        self._words = words
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at.astype(np.uint64) & _WORD)) - np.uint64(1)
        return self._before[at >> 6] + np.bitwise_count(self._words[at >> 6] & below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self._words[at >> 6] >> (at.astype(np.uint64) & _WORD)) & np.uint64(1) != 0


class _WaveletMatrix:
    """Symbol counts of any prefix of a sequence, one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, width: int):
        self._levels = []
        for bit in reversed(range(width)):
            ones = symbols >> bit & 1 != 0
            self._levels.append((bit, _Bits(ones), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits, zeros in self._levels:
            ones = bits.ones_before(at)
            at = np.where(symbol >> bit & 1 != 0, zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        return self._down(symbol, before) - self._down(symbol, np.zeros_like(before))

    def get(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for bit, bits, zeros in self._levels:
            one, ones = bits.get(at), bits.ones_before(at)
            symbol |= one.astype(symbol.dtype) << bit
            at = np.where(one, zeros + ones, at - ones)
        return symbol


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ordered = keys[order]
    ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    return ranks


def suffix_order(symbols: np.ndarray, width: int) -> np.ndarray:
    """Suffix positions in order. A suffix ends at the next 0; equal ones go by position."""
    n = len(symbols)
    at = np.arange(n)
    end = np.minimum.accumulate(np.where(symbols == 0, at, n)[::-1])[::-1]
    taken = min(n, max(1, 62 // width))
    keys = np.zeros(n, np.int64)
    for i in range(taken):
        keys <<= width
        keys[: n - i] += np.where(at[: n - i] + i < end[: n - i], symbols[i:], 0)
    ranks, longest = _ranks(keys), int((end - at).max(initial=0))
    while taken < longest:
        inside = at + taken < end
        then = np.zeros(n, np.int64)
        then[inside] = ranks[at[inside] + taken] + 1
        ranks = _ranks(ranks * (n + 1) + then)
        taken *= 2
    return np.argsort(ranks * n + at)


class FMIndex:
    """Finds phrases in ``symbols``, an array of runs of symbols from 1 to ``largest``, each run ended by a 0.

    Backward search narrows each phrase's range of suffixes from its last symbol to its
    first by wavelet ranks. Positions are kept for every ``sample``-th symbol and for run
    starts; the others are found by stepping back to one of these.
    """

    def __init__(self, symbols: np.ndarray, largest: int, sample: int = 16):
        width = max(1, int(largest).bit_length())
        symbols = symbols.astype(np.int64)
        order = suffix_order(symbols, width)
        before = np.where(order > 0, symbols[order - 1], 0)
        self._size = len(symbols)
        self._first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self._last = _WaveletMatrix(before, width)
        kept = (order % sample == 0) | (before == 0)
        self._kept, self._positions = _Bits(kept), order[kept]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of ``phrases`` (rows of symbols, filled with 0 on the left): phrase numbers and start positions."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self._size, np.int64)
        for column in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((phrases[:, column] > 0) & (low < high))
            symbol = phrases[live, column].astype(np.int64)
            low[live] = self._first[symbol] + self._last.count(symbol, low[live])
            high[live] = self._first[symbol] + self._last.count(symbol, high[live])
        counts = np.where((phrases > 0).any(axis=1), np.maximum(high - low, 0), 0)
        phrase = np.repeat(np.arange(len(phrases)), counts)
        row = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        steps = np.zeros(len(row), np.int64)
        walking = np.flatnonzero(~self._kept.get(row))
        while len(walking):
            symbol = self._last.get(row[walking])
            row[walking] = self._first[symbol] + self._last.count(symbol, row[walking])
            steps[walking] += 1
            walking = walking[~self._kept.get(row[walking])]
        return phrase, self._positions[self._kept.ones_before(row)] + steps
