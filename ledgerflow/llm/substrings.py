"""Removal of long passages that earlier documents hold, by difference-cover sorts around shared anchors.

A string of ``LENGTH`` bytes is known by its anchor, the least hash of the ``ANCHOR``-byte strings
in it. Equal strings have equal anchors, and neighbouring strings mostly share theirs, so a text
falls into stretches with one anchor each:

1. Texts send their anchors' hashes, and learn which of them another text has too.
2. Only stretches with such anchors are sent on, each to the bucket of its anchor. Copies of whole
   texts stay out, as they lose all that the first one can match.
3. A bucket sorts its strings by the samples of a difference cover and compares neighbours.

The sort knows every suffix by its first ``LENGTH`` bytes, which is all that a match needs. Of every
three positions two are sampled. Numbers of 6-byte words make triples that number 18 bytes, and
triples of these number 48. Any two strings have samples at the same distance of at most 2 bytes,
so a number and the two bytes beside it tell their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegralType

from ledgerflow.llm.packing import packed, unpacked
from ledgerflow.llm.staging import staged
from ledgerflow.llm.textarrays import Texts, chunks, hash_text_spans, mix, ranges, texts_of
from ledgerflow.session import ship_package

LENGTH, ANCHOR = 50, 16
_SYMBOL, _STEP = 6, 15
_KEY = ["rank", "version"]
#: Bytes of text whose anchors, and whose stretches, meet in one bucket.
ANCHOR_TEXT, STRETCH_TEXT = 1 << 25, 1 << 22

_HOLDER = np.dtype([("rank", "<i8"), ("version", "<i8"), ("stretch", "<u8"), ("begin", "<i4")])
_STRETCH = np.dtype([("stretch", "<u8"), ("anchor", "<u8"), ("size", "<i4")])


def stretches(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same anchor: the first string's position, the bytes of all, their text and anchor."""
    size = len(texts.data)
    if size < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    words = np.ndarray(size - 7, "<u8", texts.data.tobytes(), strides=(1,)).astype(np.uint64)
    least = mix(words[:-8] * np.uint64(0x9E3779B97F4A7C15) + mix(words[8:]))
    covered, wanted = 1, LENGTH - ANCHOR + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    at = ranges(texts.offsets[:-1], np.maximum(np.diff(texts.offsets) - LENGTH + 1, 0))
    least = least[at]
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    begin = at[first]
    return begin, np.diff(np.append(first, len(at))) + LENGTH - 1, np.searchsorted(texts.offsets, begin, side="right") - 1, mix(least[first])


def _numbers(*columns: np.ndarray) -> np.ndarray:
    """Number tuples of whole numbers in their order; equal ones alike."""
    name = columns[0].astype(np.uint64)
    for column in columns[1:]:
        bits = int(column.max(initial=0)).bit_length()
        if int(name.max(initial=0)).bit_length() + bits > 64:
            name = np.unique(name, return_inverse=True)[1].astype(np.uint64)
        name = name << np.uint64(bits) | column.astype(np.uint64)
    return np.unique(name, return_inverse=True)[1]


def places(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """How many of the strings at ``begin`` are smaller than each one; equal strings have equal places."""
    size = len(data)
    names = np.ndarray(size, ">u8", np.append(data, np.zeros(8, np.uint8)).tobytes(), strides=(1,)).astype(np.uint64) >> np.uint64(64 - 8 * _SYMBOL)
    sampled = np.arange(size)
    sampled = sampled[sampled % 3 != 0]
    needed = np.zeros(size, bool)
    for ahead in range(3):
        needed[begin + ahead] = True
    for at, step in ((sampled, 0), (sampled[sampled + 3 * _SYMBOL <= size], _SYMBOL), (sampled[needed[sampled] & (sampled + LENGTH - 2 <= size)], _STEP)):
        numbered = np.zeros(size, np.int64)
        numbered[at] = _numbers(*(names[at + k * step] for k in range(3 if step else 1)))
        names = numbered
    smaller = np.zeros(len(begin), np.int64)
    # The positions with a sample so many bytes ahead are merged; each kind is counted against itself once.
    for ahead, itself in ((0, 1), (1, 0), (2, 2)):
        chosen = np.flatnonzero((begin + ahead) % 3 != 0)
        at = begin[chosen]
        order = _numbers(*(data[at + k] for k in range(ahead)), names[at + ahead], *(data[at + k] for k in range(LENGTH - 2 + ahead, LENGTH)))
        for kind in set(range(3)) - {-ahead % 3}:
            count = np.bincount(order[at % 3 == kind], minlength=len(at))
            against = (at % 3 != kind) | (kind == itself)
            smaller[chosen[against]] += (np.cumsum(count) - count)[order[against]]
    return smaller


def _ranked(docs: DataFrame) -> DataFrame:
    """Add ``rank``, a whole number in the order of ``doc_id``."""
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        return docs.withColumn("rank", F.col("doc_id").cast("long"))
    ids = docs.where("doc_id is not null").select("doc_id").distinct().repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return docs.join(staged(ids.withColumn("rank", F.monotonically_increasing_id()), "ranks"), "doc_id", "left")


def _shared_anchors(docs: DataFrame, size: int) -> DataFrame:
    """Each distinct text with its smallest ``rank`` and the anchors that other texts have too: ``rank, version, anchors``."""
    buckets = 1 + size // ANCHOR_TEXT

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            version = batch.column("version").to_numpy().view(np.uint64)
            once = np.zeros(len(version), bool)
            once[np.unique(version, return_index=True)[1]] = True
            _, _, text, anchor = stretches(texts)
            text, anchor = text[once[text]], anchor[once[text]]
            if len(text):
                yield packed((anchor % np.uint64(buckets)).astype(np.int64), version[text], {"anchors": (anchor >> np.uint64(32)).astype(np.uint32)})

    def compare(table: pa.Table) -> pa.Table:
        owner, anchor = unpacked(table, anchors=np.uint32)
        order = np.lexsort((owner, anchor))
        owner, anchor = owner[order], anchor[order]
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        last = np.append(first[1:], len(anchor)) - 1
        several = np.repeat(owner[first] != owner[last], last - first + 1)
        several[1:] &= (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        return pa.table({"version": owner[several].view(np.int64), "anchor": anchor[several].view(np.int32)})

    dealt = docs.select("version", "text").mapInArrow(deal, "bucket int, owners binary, counts binary, anchors binary")
    found = dealt.groupBy("bucket").applyInArrow(compare, "version long, anchor int").withColumn("rank", F.lit(None).cast("long"))
    every = found.unionByName(docs.select("version", "rank", F.lit(None).cast("int").alias("anchor")))
    return every.groupBy("version").agg(F.min("rank").alias("rank"), F.collect_list("anchor").alias("anchors")).select(*_KEY, "anchors")


def _by_bucket(bucket: np.ndarray, buckets: np.ndarray, values: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """The values of each of ``buckets`` in one binary value; ``bucket`` is sorted, and an entry has one value or ``sizes``."""
    edges = np.searchsorted(bucket, np.append(buckets, buckets[-1] + 1))
    if sizes is not None:
        edges = np.concatenate(([0], np.cumsum(sizes)))[edges]
    return pa.Array.from_buffers(pa.binary(), len(buckets), [None, pa.py_buffer((edges * values.dtype.itemsize).astype(np.int32)), pa.py_buffer(values.tobytes())])


def _repeats(docs: DataFrame, size: int) -> DataFrame:
    """Spans that are covered by strings of smaller ranks: ``rank, version, begin, end``. ``docs`` have ``anchors``."""
    buckets = 1 + size // STRETCH_TEXT

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            begin, length, text, anchor = stretches(texts)
            lists = batch.column("anchors")
            holder = np.repeat(np.arange(len(texts), dtype=np.uint64), pc.list_value_length(lists).to_numpy())
            known = holder << np.uint64(32) | lists.flatten().to_numpy().view(np.uint32)
            chosen = np.flatnonzero(np.isin(text.astype(np.uint64) << np.uint64(32) | anchor >> np.uint64(32), known))
            if not len(chosen):
                continue
            bucket = (anchor[chosen] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            chosen, bucket = chosen[order], bucket[order]
            begin, length, text, anchor = begin[chosen], length[chosen], text[chosen], anchor[chosen]
            holders, heads = np.zeros(len(chosen), _HOLDER), np.zeros(len(chosen), _STRETCH)
            holders["rank"], holders["version"] = (batch.column(c).to_numpy()[text] for c in _KEY)
            holders["stretch"] = heads["stretch"] = hash_text_spans(texts, begin, begin + length)
            holders["begin"], heads["size"], heads["anchor"] = begin - texts.offsets[text], length, anchor
            # What several documents hold is sent once.
            once = np.sort(np.unique(heads["stretch"], return_index=True)[1])
            found = np.unique(bucket)
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(found.astype(np.int32)), "holders": _by_bucket(bucket, found, holders), "heads": _by_bucket(bucket[once], found, heads[once]),
                "data": _by_bucket(bucket[once], found, texts.data[ranges(begin[once], length[once])], length[once])})

    def match(table: pa.Table) -> pa.Table:
        holders, heads, data = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("holders", _HOLDER), ("heads", _STRETCH), ("data", np.uint8)))
        stretch, once = np.unique(heads["stretch"], return_index=True)
        length = heads["size"][once].astype(np.int64)
        _, anchor, sharing = np.unique(heads["anchor"][once], return_inverse=True, return_counts=True)
        # Strings can only equal those of other stretches with their anchor.
        sorted_length = np.where(sharing[anchor] > 1, length, 0)
        data = data[ranges((np.cumsum(heads["size"], dtype=np.int64) - heads["size"])[once], sorted_length)]
        which = np.searchsorted(stretch, holders["stretch"])
        first = np.full(len(stretch), np.iinfo(np.int64).max)
        np.minimum.at(first, which, holders["rank"])
        strings = np.maximum(sorted_length - LENGTH + 1, 0)
        offset, whose = ranges(np.zeros(len(stretch), np.int64), strings), np.repeat(np.arange(len(stretch)), strings)
        place = places(data, offset + (np.cumsum(sorted_length) - sorted_length)[whose])
        order = np.argsort(place)
        ranks = first[whose[order]]
        group = np.flatnonzero(np.diff(place[order], prepend=-1))
        gone = np.zeros(len(order), bool)
        if len(order):
            gone[order] = np.repeat(np.minimum.reduceat(ranks, group), np.diff(np.append(group, len(order)))) < ranks
        # The first holder of a stretch loses these runs of strings, later ones lose all of it.
        before, after = np.roll(gone, 1) & (offset > 0), np.roll(gone, -1) & (offset < strings[whose] - 1)
        starts, ends = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after)
        runs = np.bincount(whose[starts], minlength=len(stretch))
        later = holders["rank"] > first[which]
        count = np.where(later, 1, runs[which])
        run = ranges(np.where(later, 0, (np.cumsum(runs) - runs)[which]), count)
        holder = np.repeat(np.arange(len(holders)), count)
        all_of_it = later[holder]
        run[all_of_it] = -1
        begin = np.where(all_of_it, 0, np.append(offset[starts], 0)[run])
        end = np.where(all_of_it, length[which[holder]], np.append(offset[ends], 0)[run] + LENGTH)
        shift = holders["begin"][holder]
        return pa.table({**{c: holders[c][holder] for c in _KEY}, "begin": (begin + shift).astype(np.int32), "end": (end + shift).astype(np.int32)})

    dealt = docs.select("doc_id", *_KEY, "text", "anchors").mapInArrow(deal, "bucket int, holders binary, heads binary, data binary")
    return dealt.groupBy("bucket").applyInArrow(match, "rank long, version long, begin int, end int")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every byte that lies in a 50-byte string which also starts in a document with a smaller id.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` (binary, as a cut may split a
    character), one row for each row of ``docs``. Matches are judged on the texts as given. A
    null text is empty. Rows without ``doc_id`` lose nothing, and rows that share an id count as
    one document.
    """
    ship_package(docs.sparkSession)
    ranked = _ranked(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    # A text without an id has a version of its own and so meets no other.
    keyed = ranked.select("doc_id", "text", F.coalesce("rank", F.lit(0)).alias("rank"), F.xxhash64("text", F.isnull("doc_id")).alias("version"))
    long = keyed.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    size = long.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    firsts = staged(_shared_anchors(long, size), "shared-anchors")
    # One shuffle of the texts serves both joins, as both take the same columns and no key can be null.
    placed = keyed.repartition(*_KEY)
    spans = _repeats(placed.join(firsts, _KEY), size).select(*_KEY, F.struct("begin", "end").alias("span"))
    every = spans.unionByName(firsts.select(*_KEY, F.lit(None).cast("struct<begin:int,end:int>").alias("span")))
    joined = placed.join(every.groupBy(_KEY).agg(F.collect_list("span").alias("spans")), _KEY, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans, ids = texts_of(batch.column("text")), batch.column("spans"), batch.column("doc_id")
            rows = []
            for k in range(len(texts)):
                data = texts.data[texts.offsets[k] : texts.offsets[k + 1]]
                if spans[k].is_valid:
                    begin, end = (spans[k].values.field(c).to_numpy() for c in ("begin", "end"))
                    gone = np.cumsum(np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))[: len(data)] > 0
                else:
                    # An earlier document has the same text.
                    gone = np.full(len(data), ids[k].is_valid and len(data) >= LENGTH)
                rows.append((len(data), int(gone.sum()), int((gone & ~np.concatenate(([False], gone[:-1]))).sum()) if len(data) else 0, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [()] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def passage_report(docs: DataFrame) -> DataFrame:
    """What the removal does to each document, with a checksum of the bytes it leaves."""
    return remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
