"""A full-text index over numbered words: backward search by wavelet ranks, sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, by prefix doubling.

    A 0 ends a passage: it sorts before all words and in text order, so suffixes are compared
    within their passage only.
    """
    n = len(text)
    stops = text == 0
    rank = np.where(stops, np.cumsum(stops) - 1, text.astype(np.int64) + int(stops.sum()))
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(n - width, 0)] = rank[width:] + 1
        after[stops] = 0
        key = rank * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.ones(n, np.int64)
        new[1:] = key[order][1:] != key[order][:-1]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        if new.all():
            return order
        width *= 2


class Wavelet:
    """Ranks of symbols in a sequence, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray, most: int):
        self.levels = []
        for bit in reversed(range(max(most.bit_length(), 1))):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        self.first = self._down(np.arange(most + 1), np.zeros(most + 1, np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            at = np.where((symbol >> bit) & 1, zeros + ones[at], at - ones[at])
        return at

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self._down(symbol, before) - self.first[symbol]

    def at(self, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position, and how often it occurs before it."""
        symbol = np.zeros(len(position), np.int64)
        for bit, ones, zeros in self.levels:
            one = ones[position + 1] - ones[position]
            symbol |= one << bit
            position = np.where(one, zeros + ones[position], position - ones[position])
        return symbol, position - self.first[symbol]


class FMIndex:
    """Index of passages of words numbered from 1, each passage followed by a 0."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        most = int(text.max(initial=0))
        self.size = len(text)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=most + 1))])
        self.most = most
        self.wavelet = Wavelet(text[order - 1].astype(np.int64), most)
        opens = np.ones(len(text), bool)
        opens[1:] = text[:-1] == 0
        self.sampled = ((order % SAMPLE_EVERY) == 0) | opens[order]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of ``phrases`` (phrases x words) and text positions of all occurrences."""
        which = np.flatnonzero((phrases <= self.most).all(axis=1) & (phrases > 0).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size)
        for k in reversed(range(phrases.shape[1])):
            word = phrases[which, k]
            low = self.below[word] + self.wavelet.rank(word, low)
            high = self.below[word] + self.wavelet.rank(word, high)
            found = high > low
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        which = np.repeat(which, counts)
        row = np.repeat(low, counts) + np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        return which, self._positions(row)

    def _positions(self, row: np.ndarray) -> np.ndarray:
        """Step each suffix back word by word to one whose position is kept."""
        position, steps, open_ = np.empty(len(row), np.int64), 0, np.arange(len(row))
        while len(open_):
            known = self.sampled[row]
            position[open_[known]] = self.samples[self.sample_rank[row[known]]] + steps
            open_, row = open_[~known], row[~known]
            word, before = self.wavelet.at(row)
            row = self.below[word] + before
            steps += 1
        return position
