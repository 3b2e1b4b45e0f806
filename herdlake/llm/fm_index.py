"""A compressed full-text index of word sequences: backward search over a wavelet matrix."""

from __future__ import annotations

import numpy as np

#: Symbols that end a sequence, or that occur once and so can be in no repeat.
BARRIER = 0


class WaveletMatrix:
    """Ranks of symbols in an array, from one packed bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.concatenate((packed, np.zeros(16 - len(packed) % 8, np.uint8))).view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((bit, words, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where each place ends up on the last level, in the run of its symbol."""
        for bit, words, before, zeros in self.levels:
            word = places >> 6
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)))
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places


class WordIndex:
    """The suffixes of a text of symbols in order, searched from the end of a pattern to its start."""

    def __init__(self, text: np.ndarray, depth: int):
        """``depth`` is the length of the longest pattern that will be sought."""
        n, rank, width = len(text), text.astype(np.int64), 1
        while width < depth:
            ahead = np.zeros(n, np.int64)
            ahead[: max(0, n - width)] = rank[width:] + 1
            order = np.argsort(key := rank * (n + 2 + int(rank.max(initial=0))) + ahead)
            ordered = key[order]
            classes = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
            rank = np.empty(n, np.int64)
            rank[order] = classes
            width *= 2
            if n and classes[-1] == n - 1:
                break
        order = np.argsort(rank)
        self.size = n
        self.ranks = WaveletMatrix(text[order - 1])
        every = np.arange(int(text.max(initial=0)) + 1)
        self.shift = np.concatenate(([0], np.cumsum(np.bincount(text))))[: len(every)] - self.ranks.descend(every, np.zeros_like(every))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of suffixes after putting one more symbol before each pattern."""
        both = self.ranks.descend(np.concatenate((symbols, symbols)), np.concatenate((low, high)))
        both += np.tile(self.shift[symbols], 2)
        return both[: len(low)], both[len(low) :]


def repeated_spans(index: WordIndex, text: np.ndarray, start: np.ndarray, end: np.ndarray, least: int, probe: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest stretches of ``least`` symbols or more in text[start:end] that the index holds twice.

    Returns the number of the sequence, the start and the end of each stretch.  All sequences advance
    together.  Each is matched from its end to the left while two places match.  A match that stops at
    symbol s leaves the stretches that take in s: if the few symbols from s on are found once only,
    no repeat contains them and the search goes on left of them, else one symbol further left.
    """
    which = np.flatnonzero(end - start >= least)
    first, stop = start[which], end[which].copy()
    at, low, high = stop.copy(), np.zeros(len(which), np.int64), np.full(len(which), index.size)
    resume = np.zeros(len(which), np.int64)
    found = []
    while len(which):
        symbol = text[at - 1]
        low, high = index.extend(symbol, low, high)
        twice = (high - low >= 2) & (symbol != BARRIER)
        at = np.where(twice, at - 1, at)
        probing, whole = resume > 0, twice & (at == first)
        halted = ~twice & ~probing
        done = (halted | (whole & ~probing)) & (stop - at >= least)
        found.append((which[done], at[done], stop[done]))

        target = stop - probe
        passed = probing & twice & (at <= np.maximum(target, first))
        restart = halted | (probing & ~twice) | passed
        following = np.where(passed, resume, np.where(probing, stop - 1, np.minimum(stop - 1, at - 1 + least)))
        try_probe = halted & (at - 1 + probe < following)
        resume = np.where(restart, np.where(try_probe, following, 0), resume)
        stop = np.where(restart, np.where(try_probe, at - 1 + probe, following), stop)
        at = np.where(restart, stop, at)
        low, high = np.where(restart, 0, low), np.where(restart, index.size, high)
        go_on = ~(whole & ~probing) & (np.maximum(stop, resume) - first >= least)
        if not go_on.all():
            which, first, stop, at, low, high, resume = (x[go_on] for x in (which, first, stop, at, low, high, resume))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
