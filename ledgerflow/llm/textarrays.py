"""Texts of an Arrow batch as NumPy arrays: words, spans and 64-bit hashes.

Spark deals out the documents; inside a task these helpers work on the UTF-8 bytes of
many texts at once, so no Python code runs per word. A null text counts as an empty one.
Memory is about 100 bytes per byte of the chunk at hand; a chunk holds whole texts and
ends once it has ``CHUNK_BYTES``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

#: Word characters: everything but space and the ASCII control spaces.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
#: Word characters: ASCII letters and digits, and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Texts:
    """Some whole texts: ``data`` holds their bytes, text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, chosen: np.ndarray) -> np.ndarray:
        """How many of the bytes marked in ``chosen`` each text has."""
        running = np.concatenate(([0], np.cumsum(chosen, dtype=np.int64)))
        return np.diff(running[self.offsets])

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of marked bytes within a text: starts, ends, and the first run of each text."""
        size = len(self.data)
        edges = self.offsets[self.offsets < size]
        before = np.zeros(size, bool)
        before[1:] = inside[:-1]
        before[edges] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(size, bool)
        after[:-1] = inside[1:]
        after[edges[edges > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def words(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(letters[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lines between newlines, empty ones included: starts, ends, and the first line of each text."""
        breaks = np.flatnonzero(self.data == 0x0A)
        firsts = np.searchsorted(breaks, self.offsets) + np.arange(len(self) + 1)
        starts = np.empty(len(breaks) + len(self), np.int64)
        ends = np.empty_like(starts)
        text = np.searchsorted(self.offsets, breaks, side="right") - 1
        at = np.arange(len(breaks)) + text
        starts[firsts[:-1]] = self.offsets[:-1]
        starts[at + 1] = breaks + 1
        ends[at] = breaks
        ends[firsts[1:] - 1] = self.offsets[1:]
        return starts, ends, firsts


def texts_of(column: pa.Array) -> Texts:
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Texts(data, offsets - offsets[0])


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into slices of about ``CHUNK_BYTES`` of text, always whole rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = texts_of(batch.column(column))
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(texts.offsets, texts.offsets[first] + CHUNK_BYTES, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            offsets = texts.offsets[first : last + 1]
            yield batch.slice(first, last - first), Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits count everywhere."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_FOLDED = _BYTES.copy()
_FOLDED[0x41:0x5B] = _BYTES[0x61:0x7B]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    step = np.full(size, _ODD, np.uint64)
    back = np.full(size, pow(_ODD, -1, 1 << 64), np.uint64)
    step[0] = back[0] = 1
    return np.cumprod(step, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each sequence ``values[start:end]``; equal sequences get equal hashes."""
    room = max(CHUNK_BYTES, 1 << int(len(values)).bit_length())
    step, back = _powers(room)
    running = np.empty(len(values) + 1, np.uint64)
    running[0] = 0
    np.multiply(values, step[: len(values)], out=running[1:])
    np.cumsum(running, out=running)
    found = (running[ends] - running[starts]) * back[np.minimum(starts, room - 1)]
    return mix(found + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def hash_text_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """Hashes of byte spans; ``fold`` treats A-Z as a-z."""
    return hash_spans((_FOLDED if fold else _BYTES)[texts.data], starts, ends)


def shingles(words: np.ndarray, firsts: np.ndarray, length: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and the first run of each text.

    A text of fewer words, but not none, gives one run of all its words if ``short``.
    """
    sizes = np.diff(firsts)
    counts = np.maximum(sizes - length + 1, ((sizes > 0) & short).astype(np.int64))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    starts = ranges(firsts[:-1], counts)
    ends = np.minimum(starts + length, np.repeat(firsts[1:], counts))
    return hash_spans(words, starts, ends), bounds


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` of them, for all i in order."""
    total = np.concatenate(([0], np.cumsum(counts)))
    return np.arange(total[-1]) + np.repeat(starts - total[:-1], counts)


def distinct_in_text(values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and the first of each text."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    order = np.argsort(values)
    order = order[np.argsort(text[order], kind="stable")]
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(firsts)))
