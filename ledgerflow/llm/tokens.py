"""Token counts by section, from one encoding of each whole document.

Encoding sections one by one gives other tokens at their edges than the document has. Here
the document is encoded once; each token's span is then matched with the sections' spans.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.textarrays import Texts, chunks
from ledgerflow.session import ship_package

#: How the rank files split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Which section gets a token that lies in several: that of its first byte, of its last byte, or of most of its bytes (of equals the first).
RULES = ("first", "last", "most")
#: The pattern's look-ahead fails within longer runs of blanks.
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{5000,}")
_ENCODERS: dict[int, tuple[tiktoken.Encoding, np.ndarray]] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoder(ranks: dict[bytes, int]) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder and every token's length in bytes; a worker process builds them once."""
    import tiktoken

    key = hash(frozenset(ranks.items()))
    if key not in _ENCODERS:
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        _ENCODERS[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths
    return _ENCODERS[key]


def encode_whole(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens of a text. Very long runs of blanks are cut off where the pattern cuts them: before their last blank, if a word follows."""
    parts, at = [], 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoder.encode_to_numpy(text[at : run.start()]), np.array(encoder._encode_single_piece(text[run.start() : end]), np.uint32)]
        at = end
    return np.concatenate([*parts, encoder.encode_to_numpy(text[at:])])


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, and which tokens lie in more than one. Both kinds of span leave no gaps."""
    token_starts = np.concatenate(([0], token_ends[:-1]))
    first = np.searchsorted(section_ends, token_starts, side="right")
    last = np.searchsorted(section_ends, token_ends - 1, side="right")
    owner = first if rule == "first" else last.copy()
    if rule == "most":
        for k in np.flatnonzero(last > first):
            edges = np.concatenate(([token_starts[k]], section_ends[first[k] : last[k]], [token_ends[k]]))
            owner[k] = first[k] + np.diff(edges).argmax()
    return owner, last > first


def count_section_tokens(docs: DataFrame, rank_file: str, rule: str = "most") -> DataFrame:
    """Count the tokens of every line of every document: ``doc_id, section, n_chars, n_tokens, n_shared``.

    A section is a line with its newline, numbered from 0; a text that ends in a newline has
    no further, empty section. ``n_tokens`` sums to the tokens of the whole text, as each
    token goes to one section by ``rule``; ``n_shared`` are those of them that reach into
    other sections. A null or empty text has one section without tokens. Repeated rows are
    counted alike. Texts are encoded whole, whatever their length.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_ranks(rank_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = _encoder(shared.value)
        for batch, texts in chunks(batches):
            yield _sections(batch.column("doc_id"), texts, encoder, lengths, rule)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, section int, n_chars long, n_tokens long, n_shared long")


def _sections(doc_ids: pa.Array, texts: Texts, encoder: tiktoken.Encoding, lengths: np.ndarray, rule: str) -> pa.RecordBatch:
    ids = [encode_whole(encoder, bytes(texts.data[a:b]).decode()) for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]
    token_ends = np.cumsum(lengths[np.concatenate(ids)]) if ids else np.zeros(0, np.int64)
    breaks = texts.data == 0x0A
    breaks[texts.offsets[1:][np.diff(texts.offsets) > 0] - 1] = True
    section_ends = np.flatnonzero(breaks) + 1
    owner, crossing = allocate(token_ends, section_ends, rule)
    text = np.searchsorted(texts.offsets, section_ends - 1, side="right") - 1
    heads = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    columns = [np.diff(heads[section_ends], prepend=0), np.bincount(owner, minlength=len(section_ends)), np.bincount(owner[crossing], minlength=len(section_ends))]
    empty = np.flatnonzero(np.diff(texts.offsets) == 0)
    at = np.searchsorted(text, empty)
    text, columns = np.insert(text, at, empty), [np.insert(c, at, 0) for c in columns]
    section = np.arange(len(text)) - np.searchsorted(text, text)
    return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(text)), pa.array(section.astype(np.int32)), *(pa.array(c.astype(np.int64)) for c in columns)],
                                      ["doc_id", "section", "n_chars", "n_tokens", "n_shared"])


def default_rank_file() -> str:
    """The multilingual byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
