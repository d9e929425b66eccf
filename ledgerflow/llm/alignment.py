"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Both tokenizers cut the same bytes into gapless tokens. All tokens of both, sorted by their
starts, fall into groups: a new group begins where a start reaches the furthest end so far,
which is where both tokenizers have a token border. Within a group, tokens whose bytes
overlap are linked. How often two tokens are linked over the whole corpus shows which token
of the one vocabulary stands for a token of the other.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from ledgerflow.llm.staging import staged
from ledgerflow.llm.textarrays import chunks
from ledgerflow.session import ship_package

#: How a byte-level vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text with a longer run of blanks goes to the slower encoder, as the pattern's look-ahead has a limit.
LONG = 5000
LONG_BLANK = re.compile(rf"\s{{{LONG}}}")
#: Documents whose texts have about this many bytes share one table of linked tokens.
PART_BYTES = 8 << 20
PAIR_BITS = 16

Encoded = tuple[list[int], list[int]]


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, and the others as characters from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer (B) that puts a space before the text, as A is made to do."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        import sentencepiece
        import tiktoken
        import tokenizers

        byte_of = _byte_of_character()
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in json.loads(byte_vocabulary)["model"]["vocab"].items()}
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.safe = tokenizers.Tokenizer.from_str(byte_vocabulary)
        self.safe.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        self.b_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        self.numerals = Numerals(max(len(self.a_bytes), len(self.b_bytes)))

    def _piece_bytes(self, token: int) -> bytes:
        piece = self.pieces.id_to_piece(token)
        return bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(token) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> Encoded:
        """Both tokenizers' tokens of a space and the text; none if either does not give back its bytes."""
        if not text:
            return [], []
        whole = " " + text
        a = self.safe.encode(whole, add_special_tokens=False).ids if len(whole) >= LONG and LONG_BLANK.search(whole) else self.fast.encode_ordinary(whole)
        b = self.pieces.encode(text, num_threads=1)
        same = whole.encode() == b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b))
        return (a, b) if same else ([], [])


@lru_cache(maxsize=1)
def _tokenizers(byte_vocabulary: str, piece_model: bytes) -> TokenizerPair:
    """A worker process builds the tokenizers once."""
    return TokenizerPair(byte_vocabulary, piece_model)


class Overlaps:
    """How two tokenizers cut the same bytes, from the ends of their tokens. Several texts may follow each other.

    All ends of both cut the bytes into intervals. Each interval is what one A token and one B
    token share, so it is a link; a group ends where both have an end.
    """

    def __init__(self, a_ends: np.ndarray, b_ends: np.ndarray):
        size = int(a_ends[-1]) + 1 if len(a_ends) else 0
        a_border, b_border = np.zeros(size, bool), np.zeros(size, bool)
        a_border[a_ends] = b_border[b_ends] = True
        #: Whether a token is the last one of its group.
        self.a_last, self.b_last = b_border[a_ends], a_border[b_ends]
        #: Where each link ends, and its A and B tokens.
        self.ends = np.flatnonzero(a_border | b_border)
        self.a_at, self.b_at = (np.cumsum(x) - x for x in (a_border[self.ends], b_border[self.ends]))

    def in_order(self) -> tuple[np.ndarray, np.ndarray]:
        """The places of the A and the B tokens where each group lists its A tokens, then its B tokens."""
        a_until, b_until = (np.concatenate(([0], np.flatnonzero(last) + 1)) for last in (self.a_last, self.b_last))
        a_group, b_group = (np.cumsum(last) - last for last in (self.a_last, self.b_last))
        return np.arange(len(a_group)) + b_until[a_group], np.arange(len(b_group)) + a_until[b_group + 1]


class Numerals:
    """Decimal numbers below ``count`` as bytes, with room for a separator after each."""

    def __init__(self, count: int):
        width = len(str(count)) + 1
        self.digits = np.array([str(i) for i in range(count)], f"S{width}").view(np.uint8).reshape(count, width)
        self.lengths = np.count_nonzero(self.digits, axis=1)

    def joined(self, numbers: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all numbers, each with its separator, and where each ends."""
        lengths = self.lengths[numbers]
        text = self.digits[numbers]
        text[np.arange(len(numbers)), lengths] = separators
        return text[text != 0], np.cumsum(lengths + 1)


class _Part:
    """Documents whose linked tokens are counted together before Spark sums them up."""

    def __init__(self, number: int):
        self.number, self.size, self.rows, self.pairs, self.times = number, 0, [], [], []

    def add(self, doc_ids: list, texts: list[str | None], tokenizers: TokenizerPair) -> None:
        encoded = [tokenizers.encode(text) for text in texts]
        n_a, n_b = (np.array([len(tokens[k]) for tokens in encoded], np.int64) for k in (0, 1))
        a, b = (np.concatenate([np.array(tokens[k], np.int64) for tokens in encoded]) for k in (0, 1))
        a_ends, b_ends = np.cumsum(tokenizers.a_lengths[a]), np.cumsum(tokenizers.b_lengths[b])
        found = Overlaps(a_ends, b_ends)
        # Each text ends at a border of both tokenizers, so no group or link reaches into the next one.
        until_a, until_b = np.concatenate(([0], np.cumsum(n_a))), np.concatenate(([0], np.cumsum(n_b)))
        groups = np.diff(np.concatenate(([0], np.cumsum(found.a_last)))[until_a])
        link_edges = np.searchsorted(found.ends, np.concatenate(([0], a_ends))[until_a], side="right")

        numbers, separators = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
        for at, tokens, last, end in zip(found.in_order(), (a, b), (found.a_last, found.b_last), b"|;"):
            numbers[at], separators[at] = tokens, np.where(last, end, ord(","))
        listed, ends = tokenizers.numerals.joined(numbers, separators)
        text_edges = np.concatenate(([0], ends))[until_a + until_b].tolist()

        linked = a[found.a_at] << PAIR_BITS | b[found.b_at]
        edges = link_edges.tolist()
        for k, row in enumerate(zip(doc_ids, n_a.tolist(), n_b.tolist(), groups.tolist(), np.diff(link_edges).tolist())):
            pairs, times = np.unique(linked[edges[k] : edges[k + 1]], return_counts=True)
            digest = hashlib.sha256(listed[text_edges[k] : text_edges[k + 1] - 1]).hexdigest() if row[1] else ""
            self.rows.append((*row, digest))
            self.pairs.append(pairs)
            self.times.append(times)
        self.size += sum(len(text or "") for text in texts)

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        """One row a document; the first of them also lists the part's linked tokens."""
        pairs, at, holders = np.unique(np.concatenate(self.pairs), return_inverse=True, return_counts=True)
        edges = np.cumsum([len(p) for p in self.pairs])[:-1]
        packed = lambda values: [v.astype(np.uint32).tobytes() for v in values]
        others = [None] * (len(self.rows) - 1)
        columns = [[self.number] * len(self.rows), *zip(*self.rows), packed(np.split(at, edges)), packed(self.times), [pairs, *others], [holders, *others]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def encoded_parts(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Encode every document once: its counts, its links as numbers into its part's table, and that table.

    Columns: ``part, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, at, times, pairs, holders``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_model, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    kind = pa.string() if docs.schema["doc_id"].dataType.simpleString() == "string" else pa.int64()
    schema = pa.schema([("part", pa.int64()), ("doc_id", kind), *((name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()),
                        ("at", pa.binary()), ("times", pa.binary()), ("pairs", pa.list_(pa.int64())), ("holders", pa.list_(pa.int64()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*files.value)
        number = TaskContext.get().partitionId() << 32
        part = _Part(number)
        for batch, _ in chunks(batches):
            part.add(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), tokenizers)
            if part.size >= PART_BYTES:
                yield part.batch(schema)
                number += 1
                part = _Part(number)
        if part.rows:
            yield part.batch(schema)

    doc_kind = "string" if kind == pa.string() else "long"
    return docs.select(F.col("doc_id").cast(doc_kind), "text").mapInArrow(
        encode, f"part long, doc_id {doc_kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "at binary, times binary, pairs array<long>, holders array<long>")


def count_pairs(parts: DataFrame) -> DataFrame:
    """Linked tokens of the whole corpus: ``pair, documents, is_best``; best is a pair that no other pair of its A token exceeds.

    A window holds the pairs of one A token, at most as many as vocabulary B has tokens.
    """
    listed = parts.where("pairs IS NOT NULL").select(F.inline(F.arrays_zip("pairs", "holders")))
    counts = listed.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("documents"))
    of_token = Window.partitionBy(F.shiftright("pair", PAIR_BITS))
    return counts.select("pair", "documents", (F.col("documents") == F.max("documents").over(of_token)).alias("is_best"))


def token_translations(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Which B tokens stand for each A token: ``a_id, b_id, documents, is_best``, one row for each two tokens ever linked."""
    counts = count_pairs(staged(encoded_parts(docs, byte_vocabulary, piece_model), "aligned-tokens"))
    return counts.select(F.shiftright("pair", PAIR_BITS).cast("int").alias("a_id"), F.col("pair").bitwiseAND((1 << PAIR_BITS) - 1).cast("int").alias("b_id"), "documents", "is_best")


def alignment_report(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Align every document's tokens: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``byte_vocabulary`` is a byte-level BPE file (A), ``piece_model`` a model with byte fallback
    (B). ``n_links`` counts the A and B tokens that share bytes, ``count_sum`` sums over them in
    how many documents these two are linked, and ``n_best`` counts those that no other pair of
    the A token exceeds in that. ``groups_sha256`` digests the token numbers of each group in order. A null
    or empty text, and one that a tokenizer does not give back byte by byte, has no tokens:
    zeros and an empty ``groups_sha256``. Repeated rows count as documents of their own.
    """
    parts = staged(encoded_parts(docs, byte_vocabulary, piece_model), "aligned-tokens")
    listed = parts.where("pairs IS NOT NULL").select("part", F.posexplode("pairs").alias("number", "pair"))
    counts = listed.join(count_pairs(parts), "pair").select(F.col("part").alias("counted_part"), "number", "documents", "is_best")
    rows = parts.drop("pairs", "holders")
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def total(found: pa.Table, counted: pa.Table) -> pa.Table:
        order = np.argsort(counted.column("number").to_numpy())
        documents = counted.column("documents").to_numpy()[order]
        is_best = counted.column("is_best").to_numpy(zero_copy_only=False)[order]
        sums = []
        for at, times in zip(found.column("at"), found.column("times")):
            at, times = (np.frombuffer(v.as_py(), np.uint32).astype(np.int64) for v in (at, times))
            sums.append((int(times[is_best[at]].sum()), int((documents[at] * times).sum())))
        best, summed = zip(*sums) if sums else ((), ())
        return found.append_column("n_best", pa.array(best, pa.int64())).append_column("count_sum", pa.array(summed, pa.int64())).select(names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("part").cogroup(counts.groupBy("counted_part")).applyInArrow(
        total, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
