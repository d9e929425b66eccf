"""Removal of lines that many documents repeat.

Lines are compared by a 128-bit hash of their normalised form. Only hashes and positions
are shuffled per line; a document's text moves once, to meet the positions it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.llm.staging import staged

BLANKS = " \t\n\x0b\f\r"
MIN_CHARS = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(bare: Column) -> Column:
    """A-Z in lower case; ``lower`` is faster, but also changes letters beyond ASCII."""
    ascii_only = F.length(bare) == F.octet_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(docs: DataFrame, max_documents: int = 1, min_chars: int = MIN_CHARS) -> DataFrame:
    """Positions of the lines to drop: ``doc_id, dropped`` (sorted, from 0).

    A normalised line of at least ``min_chars`` characters that more than ``max_documents``
    documents hold stays only in the document with the smallest id.
    """
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
    bare = lines.select("doc_id", "at", F.btrim("line", F.lit(BLANKS)).alias("bare")).where(F.length("bare") >= min_chars)
    key = lower_ascii(F.col("bare"))
    keyed = bare.select("doc_id", "at", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))
    if max_documents == 1:
        found = keyed.groupBy("h1", "h2").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("other")).where("keeper < other")
    else:
        each = keyed.groupBy("h1", "h2", "doc_id").count().groupBy("h1", "h2")
        found = each.agg(F.min("doc_id").alias("keeper"), F.count("*").alias("n")).where(F.col("n") > max_documents)
    # Read back from a table, this side of the join has a shuffle of its own, so that Spark can
    # split the partition of a line that a great share of all documents holds.
    dropped = keyed.join(staged(found.select("h1", "h2", "keeper"), "repeated-lines"), ["h1", "h2"]).where("doc_id > keeper")
    return dropped.groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("dropped"))


def without_positions(lines: Column, dropped: Column) -> Column:
    """The array without the elements at the sorted positions, in one pass over both."""
    starts = F.concat(F.array(F.lit(-1)), dropped)
    ends = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def drop_repeated_lines(docs: DataFrame, max_documents: int = 1, min_chars: int = MIN_CHARS) -> DataFrame:
    """Replace ``text`` by its kept lines and add ``n_lines`` (before) and ``n_dropped``.

    A null text becomes one empty line. Rows without ``doc_id`` keep all their lines, and rows
    that share an id count as one document, so a line within them is no repetition. Columns of
    the two added names are replaced; all other columns and repeated rows stay.
    """
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    dropped = repeated_lines(docs, max_documents, min_chars).select(F.col("doc_id").alias("_id"), "dropped")
    joined = docs.join(dropped, F.col("doc_id") == F.col("_id"), "left")

    # One lambda argument holds the split text, so that it is split once a row.
    def clean(lines: Column) -> Column:
        positions = F.filter(F.coalesce("dropped", F.array().cast("array<int>")), lambda at: at < F.size(lines))
        kept = F.when(F.col("dropped").isNull(), lines).otherwise(without_positions(lines, positions))
        return F.struct(F.array_join(kept, "\n").alias("text"), F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(kept)).cast("long").alias("n_dropped"))

    cleaned = joined.select(*rest, F.explode(F.transform(F.array(_lines(F.col("text"))), clean)).alias("_clean"))
    return cleaned.select(*(F.col("_clean.text") if c == "text" else c for c in docs.columns if c in rest or c == "text"), "_clean.n_lines", "_clean.n_dropped")


def line_report(docs: DataFrame) -> DataFrame:
    """What line removal does to each document, with a checksum of the text it leaves."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
