"""Near duplicates: documents whose sets of word shingles have a high Jaccard similarity.

Equal sets form one class, known by a 64-bit hash, and only classes are compared. The join
is exact and goes in four steps:

1. Shingles have a random order, their hashes. Similar sets share some of their first ones,
   so a set that shares too few of them with any other set leaves at once.
2. For the sets left, shingles are ordered by rarity. Each set indexes the shortest prefix
   that any similar set must meet: single shingles where they are rare, pairs of shingles
   where they are frequent, with the prefix extended to match.
3. Sets under one key are compared with the most central of them, and what that leaves
   unconnected with the rest. A large group of near copies so costs one comparison a member, not one a pair.
4. Links are joined to connected components.

Arrays of hashes travel in packed rows, one for each part of the input and each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, Window as W

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.packing import packed, unpacked
from ledgerflow.llm.staging import staged
from ledgerflow.llm.textarrays import NOT_BLANK, Texts, chunks, distinct_in_text, hash_spans, hash_text_spans, mix, ranges, shingles
from ledgerflow.session import ship_package

SHINGLE_WORDS = 5
PERCENT = 75
#: Shingles that more sets hold are indexed in pairs.
FREQUENT = 256
#: Frequent shingles of a set fall into slices of about this many; pairs form within a slice.
SLICE = 16
#: Of its keys, each set carries so many along to tell under which one a pair is to be compared.
LOWEST_KEYS = 8
#: Extra shared shingles that the first step asks for, as a part of the set.
EXTRA = 10
#: Words of 64 bits in the map that marks documents to index: 16 MB at most, and room for about 10 million documents.
MAP_WORDS = 1 << 20
#: Whether a set has an odd number of shared shingles in each of 256 bins. Sets that differ in
#: many bins have few shingles in common, so most pairs need no look at their sets.
ODD_BINS = [f"odd_{k}" for k in range(4)]


def _sets(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, the first of each text, and a hash of each set."""
    starts, ends, firsts = texts.words(NOT_BLANK)
    values, bounds = distinct_in_text(*shingles(hash_text_spans(texts, starts, ends, fold=True), firsts, SHINGLE_WORDS))
    return values, bounds, hash_spans(values, bounds[:-1], bounds[1:])


def spare(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its shingles a set may lack in a similar set."""
    return sizes - (percent * sizes + 99) // 100


def may_differ(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether a set may be similar to a larger one. If not, only an equal set is similar to it."""
    return 100 * sizes // percent > sizes


def _buckets(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """The size and class of every document's set: ``doc_id, n_shingles, class``."""
    ship_package(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            _, bounds, classes = _sets(texts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(classes.view(np.int64))], ["doc_id", "n_shingles", "class"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, n_shingles long, class long")


def overlapping_classes(docs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Classes that may have similar ones, each with one document: ``doc_id, class``."""
    buckets = _buckets(docs)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks(batches):
            values, bounds, classes = _sets(texts)
            sizes = np.diff(bounds)
            spared = spare(sizes, percent)
            taken = np.where(may_differ(sizes, percent), np.minimum(sizes, spared + np.maximum(sizes // EXTRA, 1)), 0)
            chosen = mix(values[ranges(bounds[:-1], taken)])
            yield packed((chosen % np.uint64(buckets)).astype(np.int64), np.repeat(classes, taken), {"shingles": (chosen >> np.uint64(32)).astype(np.uint32)})

    def shared(table: pa.Table) -> pa.Table:
        owner, shingle = unpacked(table, shingles=np.uint32)
        order = np.argsort(shingle, kind="stable")
        owner, shingle = owner[order], shingle[order]
        starts = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1])))
        several = np.maximum.reduceat(owner, starts) != np.minimum.reduceat(owner, starts)
        classes, counts = np.unique(owner[np.repeat(several, np.diff(np.append(starts, len(owner))))], return_counts=True)
        return pa.table({"class": classes.view(np.int64), "shared": counts})

    sent = docs.select("text").mapInArrow(first_shingles, "bucket int, owners binary, counts binary, shingles binary")
    # A class counts a shingle once for each of its documents in a bucket; more than enough only lets it stay.
    counts = sent.groupBy("bucket").applyInArrow(shared, "class long, shared long").groupBy("class").agg(F.sum("shared").alias("shared"))
    classes = sets.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / EXTRA))
    return classes.join(counts, "class").where(F.col("shared") >= least).select("doc_id", "class")


def prefix_keys(shingle: np.ndarray, holders: np.ndarray, size: int, percent: int = PERCENT, frequent: int = FREQUENT) -> np.ndarray:
    """Keys under which a set meets every similar one.

    ``shingle`` are those that other sets hold too, ``holders`` how many sets hold each, and
    ``size`` counts all shingles of the set. A prefix in order of rarity must hold one
    shingle more than the set may lack; of the frequent ones, the first of each slice does
    not count, since one shared shingle makes no pair.
    """
    spared = int(spare(np.int64(size), percent))
    need = spared + 1 - (size - len(shingle))
    if need <= 0 or not may_differ(np.int64(size), percent):
        return np.zeros(0, np.uint64)
    order = np.lexsort((shingle, holders))
    shingle, rare = shingle[order], int((holders <= frequent).sum())
    keys = [mix(shingle[: min(need, rare)])]
    need -= rare
    if need > 0:
        # Sizes of similar sets differ by a level at most, so two levels each give them one in common.
        level = int(np.log(size) / np.log(100 / percent))
        for at in (level, level + 1):
            slices = max(1, int((100 / percent) ** at / SLICE))
            part = mix(shingle[rare:] ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(slices)
            repeat = np.ones(len(part), bool)
            repeat[np.unique(part, return_index=True)[1]] = False
            taken = int(np.searchsorted(np.cumsum(repeat), need)) + 1
            for one in np.unique(part[:taken]):
                own = np.sort(shingle[rare:][:taken][part[:taken] == one])
                a, b = np.triu_indices(len(own), 1)
                keys.append(mix(own[a] * np.uint64(3) + mix(own[b] + np.uint64(at))))
    return np.concatenate(keys)


def odd_bins(shingle: np.ndarray) -> list[int]:
    """The bins that hold an odd number of the shingles, as bits of one number for each of ``ODD_BINS``."""
    bins = np.bincount((mix(shingle) >> np.uint64(56)).astype(np.int64), minlength=64 * len(ODD_BINS))
    return np.packbits((bins & 1).astype(np.uint8)).view(np.int64).tolist()


def marked_texts(docs: DataFrame, chosen: DataFrame, words: int = MAP_WORDS) -> DataFrame:
    """Texts of the chosen documents, found without a shuffle of texts: ``text``.

    The documents set bits in a map of bounded size, which every task gets. Documents that share
    a bit with a chosen one come along, more of them the fuller the map is.
    """
    place = F.xxhash64("doc_id")
    word, bit = F.pmod(place, F.lit(words)), F.shiftrightunsigned(place, 58).cast("int")
    one = F.expr("shiftleft(1L, bit)")
    bits = chosen.where("doc_id is not null").select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or(one).alias("bits"))
    placed = docs.where("doc_id is not null").select("text", word.alias("word"), bit.alias("bit"))
    return placed.join(F.broadcast(bits), "word").where(F.col("bits").bitwiseAND(one) != 0).select("text")


def index_classes(docs: DataFrame, chosen: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Shared shingles and keys of the chosen classes that have any key: ``class, n, shared, central, shingles, keys``
    and ``ODD_BINS``.

    Of the class's ``n`` shingles, other classes hold the ``shared`` ones in ``shingles``.
    ``central`` is high for the original that many near copies were made from: others hold all
    its shingles, while each copy has some of its own.
    """
    buckets = _buckets(docs)
    packed_type = "bucket int, owners binary, counts binary, sizes binary, shingles binary"

    def all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks(batches):
            values, bounds, classes = _sets(texts)
            sizes = np.diff(bounds)
            yield packed((mix(values) % np.uint64(buckets)).astype(np.int64), np.repeat(classes, sizes), {"sizes": np.repeat(sizes, sizes).astype(np.uint32), "shingles": values})

    def count_holders(table: pa.Table) -> pa.Table:
        owner, size, shingle = unpacked(table, sizes=np.uint32, shingles=np.uint64)
        order = np.lexsort((owner, shingle))
        owner, size, shingle = owner[order], size[order], shingle[order]
        new = np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])))
        owner, size, shingle = owner[new], size[new], shingle[new]
        starts = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1])))
        holders = np.diff(np.append(starts, len(shingle)))
        holders = np.repeat(holders, holders)
        kept = holders > 1
        return pa.Table.from_batches([packed((mix(owner[kept]) % np.uint64(buckets)).astype(np.int64), owner[kept], {
            "sizes": size[kept], "shingles": shingle[kept], "holders": holders[kept].astype(np.uint32)})])

    def make_keys(table: pa.Table) -> pa.Table:
        owner, size, shingle, holders = unpacked(table, sizes=np.uint32, shingles=np.uint64, holders=np.uint32)
        order = np.lexsort((shingle, owner))
        owner, size, shingle, holders = owner[order], size[order], shingle[order], holders[order]
        classes, starts = np.unique(owner, return_index=True)
        rows = []
        for one, a, b in zip(classes.view(np.int64).tolist(), starts, np.append(starts[1:], len(owner))):
            keys = prefix_keys(shingle[a:b], holders[a:b], int(size[a]), percent)
            if len(keys):
                rows.append((one, int(size[a]), int(b - a), float(holders[a:b].sum() / size[a]), shingle[a:b].tobytes(), keys.tobytes(), *odd_bins(shingle[a:b])))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.binary(), *(pa.int64() for _ in ODD_BINS))
        columns = zip(*rows) if rows else ([],) * len(kinds)
        return pa.table([pa.array(list(c), kind) for c, kind in zip(columns, kinds)], ["class", "n", "shared", "central", "shingles", "keys", *ODD_BINS])

    sent = marked_texts(docs, chosen).mapInArrow(all_shingles, packed_type)
    counted = sent.groupBy("bucket").applyInArrow(count_holders, packed_type + ", holders binary")
    return counted.groupBy("bucket").applyInArrow(make_keys, "class long, n long, shared long, central double, shingles binary, keys binary, " + ", ".join(f"{c} long" for c in ODD_BINS))


def _postings(index: DataFrame) -> DataFrame:
    """The classes under each key that has several, with the most central of them: ``key, class, pivot``.

    Near copies meet under many keys. Of the keys with the same classes, one stays.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([len(keys) // 8 for keys in batch.column("keys").to_pylist()], np.int64)
            keys = np.frombuffer(b"".join(batch.column("keys").to_pylist()), np.int64)
            row = pa.array(np.repeat(np.arange(len(counts)), counts))
            yield pa.RecordBatch.from_arrays([pa.array(keys), *(batch.column(c).take(row) for c in ("class", "central"))], ["key", "class", "central"])

    listed = index.select("class", "central", "keys").mapInArrow(unpack, "key long, class long, central double")
    by_key = W.partitionBy("key")
    known = listed.select("key", "class", F.max_by("class", F.struct("central", "class")).over(by_key).alias("pivot"),
                          F.count("*").over(by_key).alias("listed"), F.bit_xor(F.xxhash64("class")).over(by_key).alias("classes"))
    postings = staged(known.where("listed > 1"), "shingle-keys")
    different = postings.where("class = pivot").groupBy("listed", "classes").agg(F.min("key").alias("key"))
    return postings.join(different, "key", "left_semi").select("key", "class", "pivot")


def _similar(pairs: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a, b``) of classes that are similar, by their whole sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other, total in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist(), batch.column("total").to_pylist()):
                both = np.concatenate((np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)))
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                kept.append(100 * common >= percent * (total - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    # Few pairs are sent to the sets; only the sets that they name move.
    sets = index.select("class", "n", "shingles")
    second = sets.select(F.col("class").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("set_b"))
    first = sets.join(pairs.select(F.col("a").alias("class")).distinct(), "class", "left_semi").select(F.col("class").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("set_a"))
    joined = pairs.join(second, "b").join(first, "a")
    return joined.select("a", "b", "set_a", "set_b", (F.col("n_a") + F.col("n_b")).alias("total")).mapInArrow(compare, "a long, b long")


def link_classes(index: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Connected components of similar classes: ``node, component``. Classes without links are left out.

    First each key's most central class is compared with the others, which connects most of a
    large group. What then lies outside the largest component under a key is compared with all
    classes under it that are not connected with it yet.
    """
    postings = staged(_postings(index), "different-keys")
    keys = postings.groupBy("class").agg(F.array_sort(F.collect_list("key")).alias("keys"))
    classes = staged(index.select("class", "n", "shared", *ODD_BINS).join(keys, "class"), "classes-with-keys")
    central = postings.where("class != pivot").select(F.col("pivot").alias("a"), F.col("class").alias("b")).distinct()
    facts = classes.drop("keys")
    near = central.join(facts.withColumnRenamed("class", "b"), "b").join(_renamed(facts).withColumnRenamed("class_a", "a"), "a").where(_may_be_similar(percent))
    links = _linked(near.select("a", "b"), index, percent)
    components = staged(connected_components(links), "components")

    # Classes learn their components before their keys are listed again, so this join has one row a class.
    found = classes.join(components, F.col("class") == F.col("node"), "left").withColumn("component", F.coalesce("component", "class")).drop("node")
    labelled = staged(found.withColumn("lowest", F.slice("keys", 1, LOWEST_KEYS)).withColumn("key", F.explode("keys")).drop("keys"), "labelled-keys")
    largest = (labelled.groupBy("key", "component").count().groupBy("key")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("components")).where("components > 1").drop("components"))
    outside = staged(labelled.join(largest, "key").where("component != largest"), "outside-components")
    # Two classes outside the largest component meet once, and all pairs only under the lowest key that both are known to have.
    once = (F.col("component") == F.col("largest_a")) | (F.col("class") > F.col("class_a"))
    lowest_common = F.coalesce(F.array_min(F.array_intersect("lowest", "lowest_a")), F.col("key"))
    open_pairs = (F.col("component") != F.col("component_a")) & _may_be_similar(percent) & once & (lowest_common >= F.col("key"))
    others = labelled.join(_renamed(outside, "key"), "key").where(open_pairs).select(F.col("class_a").alias("a"), F.col("class").alias("b")).distinct()
    more = _linked(others, index, percent)
    return components if more.isEmpty() else staged(connected_components(links.unionByName(more)), "components")


def _renamed(df: DataFrame, *kept: str) -> DataFrame:
    """Columns for the first of two classes: all but ``kept`` get the ending ``_a``."""
    return df.select(*(F.col(c).alias(c if c in kept else f"{c}_a") for c in df.columns))


def _may_be_similar(percent: int) -> Column:
    """Whether two classes may be similar, by the sizes of their sets and their odd bins."""
    # Shingles that no other class holds are in neither's intersection, which rules out most copies of copies.
    differing = reduce(add, (F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_a"))) for c in ODD_BINS))
    common = F.least("shared", "shared_a", F.floor((F.col("shared") + F.col("shared_a") - differing) / 2))
    return 100 * common >= percent * (F.col("n") + F.col("n_a") - common)


def _linked(pairs: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """The similar ones of some pairs. Once written, few pairs are known to be few, and the sets stay where they are."""
    return staged(_similar(staged(pairs, "pairs"), index, percent), "similar")


def group_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group near duplicates: ``doc_id, n_shingles, component_id``, one row for each row of ``docs``.

    A document's set holds its distinct runs of five words, with A-Z in lower case; a shorter
    text is one run. Two documents link when their sets' Jaccard similarity is ``percent`` or
    more, and ``component_id`` is the smallest ``doc_id`` reachable by links. A text without
    words, or a null one, links with nothing. A row without ``doc_id`` belongs to a component
    only if its set equals that of a row with one. Repeated rows share their component.
    """
    sets = staged(shingle_sets(docs), "shingle-sets")
    chosen = staged(overlapping_classes(docs, sets, percent), "overlapping-sets")
    index = staged(index_classes(docs, chosen, percent), "shingle-index")
    components = link_classes(index, percent)
    labelled = sets.join(components, (F.col("class") == F.col("node")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class").alias("component"))
    smallest = staged(labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "smallest")
    return labelled.join(smallest, (labelled["component"] == smallest["component"]) & (labelled["n_shingles"] > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
