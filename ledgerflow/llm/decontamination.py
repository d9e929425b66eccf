"""Benchmark decontamination with a positional inverted index.

The index holds, for each block of documents and each benchmark term, the term's positions
in the block. A block's lists are intersected from the rarest term of a phrase on, each
shifted by the term's place in the phrase, so most phrases end at their first, empty list.
Benchmark items come in bounded batches, each of which is held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.llm.staging import staged
from ledgerflow.llm.textarrays import ALPHANUMERIC, chunks, hash_text_spans, ranges, texts_of
from ledgerflow.session import ship_package

WINDOW = 10
#: A near match has all terms of a phrase within so many words of its rarest term.
REACH = 20
#: Benchmark text that is held against the documents at once; it bounds what is broadcast.
BATCH_BYTES = 16 << 20


class Phrases:
    """All windows of some benchmark items: item, length, and terms as places in the sorted vocabulary."""

    def __init__(self, texts: pa.Array, window: int):
        items = texts_of(texts)
        starts, ends, firsts = items.words(ALPHANUMERIC)
        self.terms, words = np.unique(hash_text_spans(items, starts, ends, fold=True), return_inverse=True)
        sizes = np.diff(firsts)
        counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(items)), counts)
        self.length = np.minimum(sizes, window)[self.item]
        self.words = np.full((len(self.item), window), -1, np.int64)
        begins = ranges(firsts[:-1], counts)
        for place in range(window):
            has = self.length > place
            self.words[has, place] = words[begins[has] + place]


def build_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Index all documents (``row, doc_id, text``) for the given term hashes.

    Rows with a ``term`` are posting lists: ``block, term, n, positions`` (32-bit integers).
    The others are documents: ``block, number, row, doc_id, first, n_words``, where ``first`` is
    the position of the document's first word. Positions leave a gap between documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(terms)
    kind = docs.schema["doc_id"].dataType
    names = ["block", "term", "n", "positions", "number", "row", "doc_id", "first", "n_words"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        block = TaskContext.get().partitionId() << 32
        for batch, texts in chunks(batches):
            starts, ends, firsts = texts.words(ALPHANUMERIC)
            sizes = np.diff(firsts)
            first = firsts[:-1] + np.arange(len(texts)) * (2 * REACH)
            positions = ranges(first, sizes).astype(np.int32)
            hashes = hash_text_spans(texts, starts, ends, fold=True)
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            hit = np.flatnonzero(known[at] == hashes) if len(known) else np.zeros(0, np.int64)
            order = hit[np.argsort(at[hit], kind="stable")]
            found, begins = np.unique(at[order], return_index=True)
            edges = np.append(begins, len(order)).astype(np.int32)
            lists = pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(edges * np.int32(4)), pa.py_buffer(positions[order])])
            rows, blank = len(found), lambda n, of: pa.nulls(n, of)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(rows, block)), pa.array(found.astype(np.int32)), pa.array(np.diff(edges).astype(np.int64)), lists,
                blank(rows, pa.int32()), blank(rows, pa.int64()), blank(rows, batch.column("doc_id").type), blank(rows, pa.int32()), blank(rows, pa.int64())], names)
            rows = len(texts)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(rows, block)), blank(rows, pa.int32()), blank(rows, pa.int64()), blank(rows, pa.binary()),
                pa.array(np.arange(rows, dtype=np.int32)), batch.column("row"), batch.column("doc_id"), pa.array(first.astype(np.int32)), pa.array(sizes.astype(np.int64))], names)
            block += 1

    return docs.select("row", "doc_id", "text").mapInArrow(
        index, f"block long, term int, n long, positions binary, number int, row long, doc_id {kind.simpleString()}, first int, n_words long")


def _intersect(phrase: np.ndarray, lists: dict[int, np.ndarray], rarest_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of exact occurrences of a phrase, and positions of its rarest term that have all other terms near."""
    places = np.flatnonzero(phrase >= 0)
    places = places[np.argsort(rarest_first[phrase[places]], kind="stable")]
    near = lists[phrase[places[0]]]
    exact = near - places[0]
    for place in places[1:]:
        listed = lists.get(phrase[place])
        if listed is None or not (len(near) or len(exact)):
            return near[:0], near[:0]
        if len(exact):
            at = np.minimum(np.searchsorted(listed, exact + place), len(listed) - 1)
            exact = exact[listed[at] == exact + place]
        low, high = np.searchsorted(listed, near - REACH), np.searchsorted(listed, near + REACH, side="right")
        near = near[high > low]
    return exact, near


def search_index(index: DataFrame, phrases: Phrases) -> DataFrame:
    """Occurrences of the phrases: ``row, item, kind, start, stop``, in words of the document.

    ``phrase`` rows are unbroken runs covered by exact occurrences; ``proximity`` rows are
    places where all terms of a phrase stand near its rarest one without an exact occurrence.
    """
    spark = index.sparkSession
    totals = index.where("term is not null").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(phrases.terms) + 1, np.int64)
    counts[totals.column("term").to_numpy()] = totals.column("n").to_numpy()
    rarest = np.where(phrases.words >= 0, counts[phrases.words], np.iinfo(np.int64).max).argmin(1) if len(phrases.words) else np.zeros(0, np.int64)
    shared = spark.sparkContext.broadcast((phrases, counts, phrases.words[np.arange(len(rarest)), rarest]))
    names = ["row", "item", "kind", "start", "stop"]

    def search(block: pa.Table) -> pa.Table:
        phrases, counts, lead = shared.value
        term, number = block.column("term"), block.column("number")
        postings, documents = block.filter(term.is_valid()), block.filter(number.is_valid()).sort_by("number")
        lists = {t: np.frombuffer(p, np.int32) for t, p in zip(postings.column("term").to_pylist(), postings.column("positions").to_pylist())}
        present = np.zeros(len(counts), bool)
        present[list(lists)] = True
        exact, near = [], []
        for k in np.flatnonzero(present[lead]):
            starts, around = _intersect(phrases.words[k], lists, counts)
            exact.append(np.stack([np.full(len(starts), phrases.item[k]), starts, starts + phrases.length[k]]))
            if len(around):
                apart = np.searchsorted(starts, around - max(WINDOW, phrases.length[k]) - REACH) == np.searchsorted(starts, around + REACH, side="right")
                near.append(np.stack([np.full(apart.sum(), phrases.item[k]), around[apart], around[apart] + 1]))
        first, rows = documents.column("first").to_numpy(), documents.column("row").to_numpy()
        parts = []
        for kind, found in (("phrase", exact), ("proximity", near)):
            item, start, stop = np.concatenate(found, 1) if found else np.zeros((3, 0), np.int64)
            order = np.lexsort((start, item))
            item, start, stop = item[order], start[order], stop[order]
            furthest = np.maximum.accumulate(stop + item * (1 << 32)) - item * (1 << 32) if len(item) else stop
            new = np.ones(len(item), bool)
            new[1:] = (item[1:] != item[:-1]) | (start[1:] > furthest[:-1])
            begins = np.flatnonzero(new)
            last = np.append(begins[1:], len(item))[: len(begins)] - 1
            item, start, stop = item[begins], start[begins], furthest[last]
            at = np.searchsorted(first, start, side="right") - 1
            # Documents without words share their first position with the next one.
            parts.append(pa.table([rows[at], item.astype(np.int32), pa.array([kind] * len(at), pa.string()),
                                   (start - first[at]).astype(np.int32), (stop - first[at]).astype(np.int32)], names))
        return pa.concat_tables(parts)

    return index.select("block", "term", "positions", "number", "row", "first").groupBy("block").applyInArrow(search, "row long, item int, kind string, start int, stop int")


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Find every benchmark item in every document.

    Returns the documents (``row, doc_id, n_words``, one row for each input row) and
    the matches (``row, item_id, kind, start, stop``; see :func:`search_index`). An
    item of fewer than ``window`` words counts as one phrase; an empty or null item, document
    or benchmark table matches nothing. Repeated items each match.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = 1 + size // BATCH_BYTES
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    if batches > 1:
        # Another scan may split the documents differently, so their numbers are written once.
        numbered = staged(numbered, "numbered-documents")
    found, documents = [], None
    for k in range(batches):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)) == k).select("item_id", "text").toArrow().combine_chunks()
        column = items.column("text").combine_chunks() if len(items) else pa.array([], pa.string())
        phrases = Phrases(column, window)
        index = staged(build_index(numbered, phrases.terms), "word-index")
        documents = documents or index.where("number is not null").select("row", "doc_id", "n_words")
        kind = benchmark.schema["item_id"].dataType.simpleString()
        ids = spark.createDataFrame([(n, x) for n, x in enumerate(items.column("item_id").to_pylist())] if len(items) else [], f"item int, item_id {kind}")
        found.append(search_index(index, phrases).join(F.broadcast(ids), "item").select("row", "item_id", "kind", "start", "stop"))
    return documents, reduce(DataFrame.unionByName, found)


def covered(spans: Column) -> Column:
    """How many places the spans ``(start, stop)`` cover together."""
    start = F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("n"))
    step = lambda state, span: F.struct(F.greatest(state["until"], span["stop"]).alias("until"), (state["n"] + F.greatest(F.lit(0), span["stop"] - F.greatest(state["until"], span["start"]))).alias("n"))
    return F.aggregate(F.array_sort(spans), start, step, lambda state: state["n"])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What exact benchmark phrases cover in each document, one row for each input row."""
    documents, matches = find_benchmark(docs, benchmark)
    hits = matches.where("kind = 'phrase'").groupBy("row").agg(
        covered(F.collect_list(F.struct("start", "stop"))).alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return documents.join(hits, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
