"""Periodic runs: stretches of a text in which the same words come again and again.

A run is a maximal stretch of words with smallest period q that holds at least two periods.
To find them, a text is covered by blocks whose lengths are powers of two. A block inside a
run occurs again one period later, so its occurrences in the window that follows give the
candidate periods. The suffix array lists the occurrences of each block in one interval; a
wavelet tree over it finds the next one in a window. Occurrences that overlap by half lie at
equal distances, and such a progression is taken as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerflow.llm.textarrays import NOT_BLANK, chunks, hash_text_spans, ranges
from ledgerflow.session import ship_package

#: Shorter stretches are no runs, however often they repeat.
SHORTEST = 12


class SuffixArray:
    """All suffixes of many texts in order, and names for their word sequences of length 1, 2, 4, ...

    ``levels[k][i]`` is where in ``order`` the suffixes begin that start with the ``2**k``
    words at i, so equal numbers mean equal sequences. No sequence crosses texts. At the
    last level no two sequences are equal.
    """

    def __init__(self, words: np.ndarray, firsts: np.ndarray):
        size = len(words)
        counts = np.diff(firsts)
        text, ends = np.repeat(np.arange(len(counts)), counts), np.repeat(firsts[1:], counts)
        order = np.argsort(words)
        order = order[np.argsort(text[order], kind="stable")]
        places = np.arange(size)
        rank = np.empty(size, np.int64)
        differs = (words[order[1:]] != words[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
        rank[order] = np.maximum.accumulate(np.where(np.append(True, differs), places, 0))
        self.order, self.levels = order, [rank]
        length = 1
        while True:
            # Only suffixes that equal a neighbour so far are sorted further.
            equal = np.zeros(size + 1, bool)
            equal[1:-1] = rank[order[1:]] == rank[order[:-1]]
            places = np.flatnonzero(equal[1:] | equal[:-1])
            if not len(places):
                return
            rows = order[places]
            following = rows + length
            after = np.where(following < ends[rows], rank[np.minimum(following, size - 1)], -1)
            key = rank[rows] * (size + 1) + after + 1
            sorting = np.argsort(key, kind="stable")
            rows, key = rows[sorting], key[sorting]
            order[places] = rows
            rank = rank.copy()
            rank[rows] = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), places, 0))
            self.levels.append(rank)
            length *= 2

    def agreeing(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words before ``left`` and ``right`` are equal, and how many from there on."""
        found = []
        for forwards in (False, True):
            a, b = left.copy(), right.copy()
            for k in reversed(range(len(self.levels) - 1)):
                step, rank = 1 << k, self.levels[k]
                at_a, at_b = (a, b) if forwards else (a - step, b - step)
                inside = (at_a >= 0) & (at_b < len(rank))
                equal = inside & (rank[np.where(inside, at_a, 0)] == rank[np.where(inside, at_b, 0)]) & (a != b)
                move = np.where(equal, step if forwards else -step, 0)
                a, b = a + move, b + move
            found.append(np.abs(a - left))
        return found[0], found[1]


class WaveletTree:
    """Finds the smallest value that is not below a bound, within an interval of an array of positions."""

    def __init__(self, values: np.ndarray):
        self.zeros = []
        for bit in reversed(range(len(values).bit_length())):
            is_zero = (values >> bit & 1) == 0
            self.zeros.append(np.concatenate(([0], np.cumsum(is_zero))).astype(np.int32))
            values = np.concatenate((values[is_zero], values[~is_zero]))

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``bound`` in each interval ``low:high``, or -1."""
        top = len(self.zeros) - 1
        bound = np.minimum(bound, (1 << top + 1) - 1)
        below = np.zeros(len(low), np.int64)
        at, end = low, high
        for level, zeros in enumerate(self.zeros):
            right = (bound >> (top - level) & 1).astype(bool)
            below += np.where(right, zeros[end] - zeros[at], 0)
            at, end = self._descend(zeros, at, end, right)
        # The successor is the value with this number in the interval.
        found, number = np.zeros(len(low), np.int64), below.copy()
        at, end = low, high
        for level, zeros in enumerate(self.zeros):
            in_left = zeros[end] - zeros[at]
            right = number >= in_left
            number -= np.where(right, in_left, 0)
            found |= right.astype(np.int64) << (top - level)
            at, end = self._descend(zeros, at, end, right)
        return np.where(below < high - low, found, -1)

    @staticmethod
    def _descend(zeros: np.ndarray, at: np.ndarray, end: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.where(right, zeros[-1] + at - zeros[at], zeros[at]), np.where(right, zeros[-1] + end - zeros[end], zeros[end])


def windows(longest: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    """Levels of blocks, each with the smallest and the largest period that they find.

    A stretch of at least ``q + 2 * block - 1`` words surely holds an aligned block and its copy
    q words later, so every period gets the longest blocks for which its runs are long enough.
    """
    periods = np.arange(1, longest // 2 + 1)
    levels = np.frexp((np.maximum(shortest, 2 * periods) - periods + 1) // 2)[1] - 1
    for level in np.unique(levels):
        chosen = periods[levels == level]
        yield int(level), int(chosen[0]), int(chosen[-1])


def _candidates(suffixes: SuffixArray, tree: WaveletTree, level: int, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and possible periods there, from blocks of ``2**level`` words that occur again ``low`` to ``high`` words later."""
    block, rank = 1 << level, suffixes.levels[level]
    sizes = np.bincount(rank, minlength=len(rank))
    here = np.arange(0, len(rank), block)
    here = here[sizes[rank[here]] > 1]
    bound = here + low
    while len(here):
        first = rank[here]
        last = first + sizes[first]
        found = tree.successor(first, last, bound)
        fits = (found >= 0) & (found <= here + high)
        here, first, last, found = here[fits], first[fits], last[fits], found[fits]
        step = tree.successor(first, last, found + 1) - found
        yield here, found - here
        bound = found + 1
        many = np.flatnonzero((step > 0) & (2 * step <= block))
        if len(many):
            start, copy, step = here[many], found[many], step[many]
            before, after = suffixes.agreeing(start, start + step)
            start_0, end_0 = start - before, start + step + after
            before, after = suffixes.agreeing(copy, copy + step)
            start_1, end_1 = copy - before, copy + step + after
            # A longer period maps the one periodic stretch onto the other: their ends meet, or their starts do.
            yield start, step
            yield start, end_1 - end_0
            yield start, start_1 - start_0
            # Or both stretches touch, and members of the progression are periods across the joint.
            longest = np.minimum.reduce([np.full(len(start), high), end_0 - start_0, end_1 - start_1, (end_1 - start_0) // 2])
            members = np.where((end_0 >= start_1) & (start_0 != start_1), np.maximum((longest - copy + start) // step + 1, 0), 0)
            yield np.repeat(start, members), np.repeat(copy - start, members) + ranges(np.zeros(len(start), np.int64), members) * np.repeat(step, members)
            bound[many] = copy + (end_1 - block - copy) // step * step + 1


def find_runs(words: np.ndarray, firsts: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of at least ``shortest`` words and two periods, by start and period: starts, ends, periods.

    ``words`` are numbers that stand for the words of many texts; text i has those from
    ``firsts[i]`` on.
    """
    found = [(np.zeros(0, np.int64),) * 3]
    if len(words):
        suffixes = SuffixArray(words, firsts)
        tree = WaveletTree(suffixes.order)
        for level, low, high in windows(int(np.diff(firsts).max()), shortest):
            for at, period in _candidates(suffixes, tree, level, low, high) if level < len(suffixes.levels) - 1 else ():
                at, period = at[period > 0], period[period > 0]
                before, after = suffixes.agreeing(at, at + period)
                length = before + after + period
                right = length >= np.maximum(shortest, 2 * period)
                found.append(((at - before)[right], (at - before + length)[right], period[right]))
    starts, ends, periods = map(np.concatenate, zip(*found))
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    # A stretch found with a multiple of its period comes after the one with the period itself.
    smallest = np.ones(len(starts), bool)
    smallest[1:] = (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1])
    starts, ends, periods = starts[smallest], ends[smallest], periods[smallest]
    order = np.lexsort((periods, starts))
    return starts[order], ends[order], periods[order]


def _runs_of_texts(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[tuple[pa.Array, list[tuple]]]:
    """The keys of some texts, and for each text its bytes and its runs."""
    for batch, texts in chunks(batches):
        starts, ends, firsts = texts.words(NOT_BLANK)
        runs = find_runs(hash_text_spans(texts, starts, ends), firsts, shortest)
        edges = np.searchsorted(runs[0], firsts)
        own = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
        yield batch.column("doc_id"), [(texts.data[a:b].tobytes(), runs[0][s] - first, runs[1][s] - first, runs[2][s])
                                       for a, b, first, s in zip(texts.offsets[:-1], texts.offsets[1:], firsts, own)]


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every periodic run of every text: ``doc_id, start, length, period``, counted in words from 0."""
    return collapse_runs(docs, shortest).select("doc_id", F.inline("runs"))


def _kept_words(text: bytes, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> str:
    """The words of a text that no run holds after its first period, joined by single spaces."""
    words = text.split()  # cuts at the same blanks as NOT_BLANK
    if len(starts):
        holding = np.bincount(starts + periods, minlength=len(words) + 1) - np.bincount(ends, minlength=len(words) + 1)
        words = compress(words, (np.cumsum(holding) == 0).tolist())
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Leave the first period of every run: ``doc_id, runs, text``, with the kept words joined by single spaces.

    ``runs`` lists ``start, length, period`` by start and period, in words counted from 0. A word
    goes if any run holds it after that run's first period. Repeated rows are treated alike; a
    null text counts as an empty one.
    """
    ship_package(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, found in _runs_of_texts(batches, shortest):
            starts, ends, periods = (np.concatenate([text[k] for text in found]) for k in (1, 2, 3))
            runs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in (starts, ends - starts, periods)], ["start", "length", "period"])
            edges = np.concatenate(([0], np.cumsum([len(text[1]) for text in found]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([doc_ids, pa.ListArray.from_arrays(pa.array(edges), runs), pa.array([_kept_words(*text) for text in found], pa.string())], ["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")


def repetition_report(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Summarize :func:`collapse_runs`: ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256``.

    ``start`` to ``exponent_milli`` (1000 times how many periods it has, rounded down) describe
    the longest run, of equals the first and then the one with the shortest period; they are null without runs.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    found = collapse_runs(docs, shortest).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
