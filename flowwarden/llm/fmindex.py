"""A compressed index of word sequences: backward search over a wavelet matrix."""

from __future__ import annotations

import numpy as np


class BitRank:
    """Packed bits that count the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        ones = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        self.before = np.concatenate([[0], ones[:-1]])

    def ones(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Counts of a symbol before any place of a sequence of whole numbers."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels: list[tuple[int, BitRank, int]] = []
        first = np.zeros(largest + 1, np.int64)  # where the search for each symbol starts
        for bit in reversed(range(max(largest, 1).bit_length())):
            bits = (symbols >> bit & 1).astype(bool)
            level = bit, BitRank(bits), int(len(bits) - bits.sum())
            self.levels.append(level)
            first = self._down(level, np.arange(largest + 1), first)
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.first = first

    @staticmethod
    def _down(level: tuple[int, BitRank, int], symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        bit, bits, zeros = level
        ones = bits.ones(places)
        return np.where(symbols >> bit & 1, zeros + ones, places - ones)

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often ``symbols[i]`` stands before ``places[i]``."""
        for level in self.levels:
            places = self._down(level, symbols, places)
        return places - self.first[symbols]


class FMIndex:
    """Index of a sequence of whole numbers for patterns of at most ``depth`` symbols."""

    def __init__(self, sequence: np.ndarray, depth: int):
        rank, known = sequence.astype(np.int64), 1
        while known < depth:  # ranks of ever longer prefixes order the suffixes
            step = min(known, depth - known)
            later = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), np.int64)])
            _, rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + later, return_inverse=True)
            known += step
        self.rank = rank  # equal where ``depth`` symbols are equal
        self.order = np.argsort(rank, kind="stable")
        largest = int(sequence.max(initial=0))
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=largest + 1))])
        self.before = WaveletMatrix(sequence[self.order - 1], largest)

    def matches(self, sequence: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range of the ``length`` symbols from each start, found from the last symbol backwards.

        The patterns are part of the indexed sequence. A search ends early once only the pattern's own
        occurrence is left; its range then has the size 1.
        """
        last = sequence[starts + length - 1]
        low, high = self.starts[last], self.starts[last + 1]
        active = np.flatnonzero(high - low > 1)
        for back in range(length - 2, -1, -1):
            symbols = sequence[starts[active] + back]
            low[active] = self.starts[symbols] + self.before.count(symbols, low[active])
            high[active] = self.starts[symbols] + self.before.count(symbols, high[active])
            active = active[high[active] - low[active] > 1]
        return low, high
