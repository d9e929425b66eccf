"""Character n-gram model with modified Kneser-Ney smoothing.

Characters fold into 64 symbols, so an n-gram packs into ``6 * n`` bits and a language has
at most ``64 ** ORDER`` of them (16.8 million) however large the corpus grows. That bound
is what allows the finished model to be broadcast.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from ledgerflow.llm.textarrays import Texts

ORDER = 4
BITS = 6
SKIPPED = 255


def _symbols() -> np.ndarray:
    """a-z, blank, digit, sentence mark, other mark; beyond ASCII a character's last byte tells it apart."""
    table = np.full(256, 29, np.uint8)
    table[0x41:0x5B] = table[0x61:0x7B] = np.arange(26)
    table[[0x20, *range(0x09, 0x0E)]] = 26
    table[0x30:0x3A] = 27
    table[[ord(mark) for mark in ".,;:!?'\"-()"]] = 28
    table[0x80:0xC0] = 32 + np.arange(64) % 32
    table[0xC0:] = SKIPPED
    # Of a character of three or four bytes, every byte but the first counts.
    return table


SYMBOLS = _symbols()


def packed_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every text's n-grams in order, packed into integers, and the first of each text."""
    symbols = SYMBOLS[texts.data]
    used = symbols != SKIPPED
    firsts = np.concatenate(([0], np.cumsum(used)))[texts.offsets]
    symbols = symbols[used].astype(np.uint32)
    size = max(len(symbols) - ORDER + 1, 0)
    packed = np.zeros(size, np.uint32)
    for at in range(ORDER):
        packed = (packed << np.uint32(BITS)) | symbols[at : at + size]
    counts = np.maximum(np.diff(firsts) - ORDER + 1, 0)
    whole = np.zeros(size + 1, np.int64)
    has = counts > 0
    np.add.at(whole, firsts[:-1][has], 1)
    np.add.at(whole, firsts[:-1][has] + counts[has], -1)
    return packed[np.cumsum(whole[:-1]) > 0], np.concatenate(([0], np.cumsum(counts)))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more."""
    n1, n2, n3, n4 = (max(int((counts == k).sum()), 1) for k in (1, 2, 3, 4))
    share = n1 / (n1 + 2 * n2)
    raw = np.array([0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3])
    return np.clip(raw, [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])


class KneserNey:
    """Per order, sorted arrays: the n-grams with their probabilities, the contexts with their back-off weights."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        grams, counts = grams[order].astype(np.int64), counts[order]
        levels = []
        for n in range(ORDER, 0, -1):
            off = _discounts(counts)
            kind = np.minimum(counts, 3)
            contexts, first = np.unique(grams >> BITS, return_index=True)
            totals = np.add.reduceat(counts, first)
            weights = np.add.reduceat(off[kind], first) / totals
            sizes = np.diff(np.append(first, len(grams)))
            levels.append((grams, (counts - off[kind]) / np.repeat(totals, sizes), contexts, weights, sizes))
            grams, counts = np.unique(grams & ((1 << BITS * (n - 1)) - 1), return_counts=True)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        below_keys, below = np.zeros(1, np.int64), np.full(1, 1 / (1 << BITS))
        for n, (grams, own, contexts, weights, sizes) in enumerate(reversed(levels)):
            below = own + np.repeat(weights, sizes) * below[np.searchsorted(below_keys, grams & ((1 << BITS * n) - 1))]
            below_keys = grams
            self.levels.insert(0, (grams.astype(np.uint32), np.log(below).astype(np.float32),
                                   contexts.astype(np.uint32), np.log(weights).astype(np.float32)))

    @cached_property
    def _last_symbols(self) -> tuple[np.ndarray, np.ndarray]:
        """For each context of the longest n-grams: a bit for each symbol that follows it, and the place of the first one."""
        grams = self.levels[0][0]
        contexts = grams >> np.uint32(BITS)
        edges = np.searchsorted(contexts, np.arange((1 << BITS * (ORDER - 1)) + 1, dtype=np.uint32))
        follow = np.zeros(len(edges) - 1, np.uint64)
        filled = np.flatnonzero(np.diff(edges))
        if len(filled):
            follow[filled] = np.bitwise_or.reduceat(np.uint64(1) << (grams & np.uint32((1 << BITS) - 1)).astype(np.uint64), edges[filled])
        return follow, edges[:-1].astype(np.uint32)

    def _find(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the longest n-grams stand in their list, and which of them are there."""
        follow, first = self._last_symbols
        contexts = packed >> np.uint32(BITS)
        bit = np.uint64(1) << (packed & np.uint32((1 << BITS) - 1)).astype(np.uint64)
        symbols = follow[contexts]
        return first[contexts] + np.bitwise_count(symbols & (bit - np.uint64(1))), (symbols & bit) != 0

    def log_probabilities(self, packed: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each n-gram's last symbol after the ones before it."""
        found = np.zeros(len(packed), np.float32)
        left = np.arange(len(packed))
        for n, (grams, logs, contexts, weights) in zip(range(ORDER, 0, -1), self.levels):
            keys = packed[left] & np.uint32((1 << BITS * n) - 1)
            if n == ORDER:
                at, known = self._find(keys)
                if known.all():
                    return logs[at]
            else:
                at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
                known = grams[at] == keys
            found[left[known]] += logs[at[known]]
            left, keys = left[~known], keys[~known] >> np.uint32(BITS)
            if not len(left):
                return found
            at = np.minimum(np.searchsorted(contexts, keys), len(contexts) - 1)
            found[left] += np.where(contexts[at] == keys, weights[at], np.float32(0))
        found[left] -= np.float32(BITS * np.log(2))
        return found
