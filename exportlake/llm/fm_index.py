"""A compressed full-text index over integer sequences that counts patterns by backward search."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """FM-index whose Burrows-Wheeler transform is kept as a wavelet matrix of packed bits.

    ``text`` holds symbols from 0 and ends with 0, which no pattern has; patterns of up to ``longest`` symbols can be
    counted, many at once.
    """

    def __init__(self, text: np.ndarray, longest: int):
        symbols = int(text.max(initial=0)) + 1
        last = text[self._suffixes(text, longest) - 1]
        self.size = len(text)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        for shift in reversed(range(max(1, (symbols - 1).bit_length()))):
            bits = (last >> shift & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(128 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((packed, ones, int(len(bits) - bits.sum())))
            last = np.concatenate([last[~bits], last[bits]])
        self.start = self._down(np.arange(symbols), np.zeros(symbols, np.int64))

    @staticmethod
    def _suffixes(text: np.ndarray, longest: int) -> np.ndarray:
        """Suffixes in order of their first ``longest`` symbols, at least, by prefix doubling."""
        rank, width = text.astype(np.int64), 1
        while True:
            key = rank * (len(text) + 1)
            key[:-width or None] += (rank[width:] + 1)[:len(text)]
            order = np.argsort(key, kind="stable")
            if width * 2 >= longest:
                return order
            ordered = key[order]
            rank = np.empty_like(key)
            rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            width *= 2

    def _down(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Follow places through the levels along their symbols' bits."""
        for level, (packed, ones, zeros) in enumerate(self.levels):
            word, bit = places >> 6, (places & 63).astype(np.uint64)
            rank = ones[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            places = np.where(symbols >> (len(self.levels) - 1 - level) & 1, zeros + rank, places - rank)
        return places

    def repeated(self, patterns: np.ndarray) -> np.ndarray:
        """Which rows of ``patterns``, all of which are in the text, are in it more than once."""
        out = np.zeros(len(patterns), bool)
        at = np.arange(len(patterns))
        low, high = np.zeros(len(at), np.int64), np.full(len(at), self.size)
        for k in reversed(range(patterns.shape[1])):
            symbol = patterns[at, k]
            ends = self._down(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
            base = self.before[symbol] - self.start[symbol]
            low, high = base + ends[:len(at)], base + ends[len(at):]
            more = high - low > 1  # a pattern that is down to one place can't gain another
            at, low, high = at[more], low[more], high[more]
        out[at] = True
        return out
