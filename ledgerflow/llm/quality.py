"""Quality rules: repetition and length rules, then perplexity limits for each language.

A character model and a word model per language are counted over the whole corpus. A document
whose perplexity lies far above its language's usual values reads like noise, one far below
like a template; both leave. Characters show foreign spelling, words show a foreign vocabulary
and order. Copies have usual characters but well-known words, so for words only the upper limit holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerflow.llm.charmodel import BITS, ORDER, KneserNey, packed_ngrams
from ledgerflow.llm.packing import packed, unpacked
from ledgerflow.llm.staging import staged
from ledgerflow.llm.textarrays import NOT_BLANK, Texts, chunks, hash_text_spans, mix, shingles
from ledgerflow.llm.wordmodel import log_terms, token_pairs, tokens
from ledgerflow.session import ship_package

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
BAND_WIDTH = 6.0
#: Tokens that are counted and scored together, about.
BUCKET_TOKENS = 1 << 21
#: Tokens that are looked at to find the common words.
SAMPLED_TOKENS = 1 << 22
TURNS = 4
_PENDING = 4_000_000

_MARKS = np.zeros(256, bool)
_MARKS[[ord(mark) for mark in "#*$%&|<>"]] = True


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Count every language's n-grams over all documents: ``(lang, gram, n)``. A null language is one of its own."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str | None, int] = {}
        keys, counts, waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every = np.concatenate([keys, *(k for k, _ in waiting)])
            found, at = np.unique(every, return_inverse=True)
            return found, np.bincount(at, np.concatenate([counts, *(n for _, n in waiting)]), len(found)).astype(np.int64)

        for batch, texts in chunks(batches):
            langs = np.array([names.setdefault(x, len(names)) for x in batch.column("lang").to_pylist()], np.int64)
            grams, firsts = packed_ngrams(texts)
            waiting.append(np.unique(grams + np.repeat(langs << BITS * ORDER, np.diff(firsts)), return_counts=True))
            if sum(len(k) for k, _ in waiting) > _PENDING:
                (keys, counts), waiting = merged(), []
        keys, counts = merged()
        langs = pa.array(list(names), pa.string())
        for at in range(0, len(keys), 100_000):
            part = keys[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(part >> BITS * ORDER)), pa.array(part & ((1 << BITS * ORDER) - 1)), pa.array(counts[at : at + 100_000])], ["lang", "gram", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_models(docs: DataFrame) -> dict[str | None, KneserNey]:
    """A model for each language, from the counts of all documents."""
    table = count_ngrams(docs).toArrow()
    langs = table.column("lang").combine_chunks().dictionary_encode(null_encoding="encode")
    langs = langs if isinstance(langs, pa.DictionaryArray) else langs.combine_chunks()
    codes, grams, counts = langs.indices.to_numpy(), table.column("gram").to_numpy(), table.column("n").to_numpy()
    return {lang: KneserNey(grams[codes == k], counts[codes == k]) for k, lang in enumerate(langs.dictionary.to_pylist())}


def _repeated_words(texts: Texts, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Per text, the words covered by windows that occur at least twice in it."""
    windows, bounds = shingles(words, firsts, REPEAT_WINDOW, short=False)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    keys = mix(windows ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    starts = np.flatnonzero(again)
    starts = starts - bounds[text[starts]] + firsts[text[starts]]
    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + REPEAT_WINDOW, minlength=len(words) + 1)
    return np.diff(np.concatenate(([0], np.cumsum(np.cumsum(change)[:-1] > 0)))[firsts])


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Counts behind the rules, per text."""
    starts, ends, firsts = texts.words(NOT_BLANK)
    blank = ~NOT_BLANK[texts.data]
    heads = (texts.data & 0xC0) != 0x80
    line_starts, line_ends, first_line = texts.lines()
    filled = np.concatenate(([0], np.cumsum(~blank)))
    has_word = filled[line_ends] > filled[line_starts]
    text = np.repeat(np.arange(len(texts)), np.diff(first_line))[has_word]
    hashes = hash_text_spans(texts, np.concatenate((starts, line_starts[has_word])), np.concatenate((ends, line_ends[has_word])))
    words, lines = hashes[: len(starts)], mix(hashes[len(starts) :] ^ mix(text.astype(np.uint64) + np.uint64(1)))
    _, kept = np.unique(lines, return_index=True)
    return {
        "n_words": np.diff(firsts),
        "word_chars": texts.count(heads & ~blank),
        "n_symbols": texts.count(_MARKS[texts.data]),
        "n_dup_lines": np.bincount(text, minlength=len(texts)) - np.bincount(text[kept], minlength=len(texts)),
        "n_repeat_words": _repeated_words(texts, words, firsts),
    }


def score_documents(docs: DataFrame, models: dict[str | None, KneserNey]) -> DataFrame:
    """Rule counts, tokens of the word model and the log of the perplexity by the character model of every document.

    The last is null where a text is too short to have any.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            grams, firsts = packed_ngrams(texts)
            langs = batch.column("lang").to_pylist()
            logs = np.zeros(len(grams), np.float32)
            wanted = np.repeat(np.array([hash(x) for x in langs]), np.diff(firsts))
            for lang in set(langs):
                chosen = wanted == hash(lang)
                logs[chosen] = shared.value[lang].log_probabilities(grams[chosen]) if lang in shared.value else 0
            sizes = np.diff(firsts)
            sums = np.diff(np.concatenate(([0], np.cumsum(logs, dtype=np.float64)))[firsts])
            columns = {k: pa.array(v.astype(np.int64)) for k, v in measure(texts).items()}
            log_perplexity = pa.array(-sums / np.maximum(sizes, 1), mask=sizes == 0)
            n_tokens = np.diff(tokens(texts)[2])
            columns["n_tokens"] = pa.array(n_tokens + (n_tokens > 0))
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in ("key", "doc_id", "lang")}, **columns, "log_perplexity": log_perplexity})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("key", "doc_id", "lang", "text").mapInArrow(
        score, f"key long, doc_id {kind}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, log_perplexity double")


class Buckets:
    """How tokens are dealt into buckets of about ``BUCKET_TOKENS``. ``totals`` are the tokens of each language.

    A word's tokens share a bucket, which counts them. A common word, named with its count in
    ``common``, would outgrow any: its tokens are dealt by pair, each with the word's count.
    """

    def __init__(self, totals: dict[str | None, int], common: dict[int, int] | None = None):
        self.number = {lang: k for k, lang in enumerate(totals)}
        self.sizes = np.array(list(totals.values()), np.int64)
        self.buckets = 1 + self.sizes // BUCKET_TOKENS
        self.first = np.concatenate(([0], np.cumsum(self.buckets)))
        self.common = np.array(sorted(common or {}), np.int64)
        self.counts = np.array([common[name] for name in self.common.tolist()] if common else [], np.int64)

    def languages(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.array([self.number[x] for x in batch.column("lang").to_pylist()], np.int64)

    def deal(self, lang: np.ndarray, text: np.ndarray, words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's bucket, and its word's code there: a hash, or for common words how often other texts have it."""
        spread = lambda hashes: self.first[lang] + (hashes % self.buckets[lang].astype(np.uint64)).astype(np.int64)
        bucket, code = spread(words), (words >> np.uint64(32)).astype(np.uint32)
        if len(self.common):
            names = _names(words, lang)
            at = np.minimum(np.searchsorted(self.common, names), len(self.common) - 1)
            is_common = self.common[at] == names
            at = at[is_common]
            _, which, own = np.unique(text[is_common] * len(self.common) + at, return_inverse=True, return_counts=True)
            code[is_common] = np.minimum(self.counts[at] - own[which], (1 << 32) - 1)
            bucket[is_common] = self.first[-1] + spread(pairs)[is_common]
        return bucket, code

    def of(self, bucket: int) -> tuple[int, bool]:
        """The tokens of a bucket's language, and whether it holds common words."""
        by_word = bucket % int(self.first[-1])
        return int(self.sizes[np.searchsorted(self.first, by_word, side="right") - 1]), bucket != by_word


def _names(words: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """One number for a word in a language."""
    return mix(words + mix(lang.astype(np.uint64) + np.uint64(1))).view(np.int64)


def common_words(docs: DataFrame, totals: dict[str | None, int]) -> dict[int, int]:
    """The exact counts of words that would fill a good part of a bucket. A sample of the documents tells which to count."""
    total, least = sum(totals.values()), BUCKET_TOKENS // 16
    if total <= BUCKET_TOKENS:
        return {}
    layout = Buckets(totals)

    def counted(rows: DataFrame, chosen: np.ndarray | None = None) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in chunks(batches):
                words, _, text = token_pairs(texts)
                names, n = np.unique(_names(words, layout.languages(batch)[text]), return_counts=True)
                known = np.ones(len(names), bool) if chosen is None else np.isin(names, chosen)
                yield pa.RecordBatch.from_pydict({"name": names[known], "n": n[known]})

        return rows.select("lang", "text").mapInArrow(count, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))

    share = min(1.0, SAMPLED_TOKENS / total)
    likely = counted(docs.sample(share, seed=1) if share < 1 else docs).where(F.col("n") > share * least / 2).collect()
    return {r.name: r.n for r in counted(docs, np.array([r.name for r in likely], np.int64)).where(F.col("n") > least).collect()}


def deal_tokens(docs: DataFrame, layout: Buckets, turn: int = 0, turns: int = 1) -> DataFrame:
    """The tokens of every ``turns``-th bucket, in packed rows."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            words, pairs, text = token_pairs(texts)
            bucket, code = layout.deal(layout.languages(batch)[text], text, words, pairs)
            now = bucket % turns == turn
            keys = batch.column("key").to_numpy().view(np.uint64)
            yield packed(bucket[now], keys[text[now]], {"words": code[now], "pairs": (pairs[now] >> np.uint64(32)).astype(np.uint32)})

    return docs.select("key", "lang", "text").mapInArrow(deal, "bucket int, owners binary, counts binary, words binary, pairs binary")


def score_words(docs: DataFrame, totals: dict[str | None, int]) -> DataFrame:
    """The log of the perplexity of every text with words, by the word model: ``key, log_word_perplexity``.

    ``totals`` are the tokens of each language. Large corpora take ``TURNS`` turns, each with its
    share of the buckets, so that only a part of all tokens lies on disk at a time.
    """
    ship_package(docs.sparkSession)
    layout = Buckets(totals, common_words(docs, totals))
    turns = min(TURNS, 1 + sum(totals.values()) // BUCKET_TOKENS)

    def score(table: pa.Table) -> pa.Table:
        owner, word, pair = unpacked(table, words=np.uint32, pairs=np.uint32)
        total, common = layout.of(table.column("bucket")[0].as_py())
        keys, at = np.unique(owner, return_inverse=True)
        return pa.table({"key": keys.view(np.int64), "log": np.bincount(at, log_terms(owner, word, pair, total, common)), "n": np.bincount(at)})

    def sums(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.sum("log").alias("log"), F.sum("n").alias("n"))

    parts = [sums(deal_tokens(docs, layout, turn, turns).groupBy("bucket").applyInArrow(score, "key long, log double, n long")) for turn in range(turns)]
    if turns > 1:
        parts = [staged(part, "quality-words", free_shuffles=True) for part in parts]
    return sums(reduce(DataFrame.unionAll, parts)).select("key", (-F.col("log") / F.col("n")).alias("log_word_perplexity"))


def judge_quality(docs: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """Judge every document of ``docs`` (``doc_id, text, lang``; other columns are ignored).

    ``base_failed`` marks texts of under 20 words, or with over 30% of their words in
    repeated 8-word windows. Of the others, ``kept`` are those whose log-perplexity lies
    within ``band_width`` robust deviations of their language's median, and whose
    log-perplexity by words does not lie further above its median. An empty or null
    text has no words and fails. Repeated rows are judged alike, each in its own row.
    """
    keyed = docs.select("doc_id", "lang", "text", F.xxhash64("doc_id", "lang", "text").alias("key"))
    measured = staged(score_documents(keyed, fit_models(docs)), "quality-rules")
    totals = {r.lang: r.n for r in measured.groupBy("lang").agg(F.sum("n_tokens").alias("n")).collect()}
    scored = staged(measured.join(score_words(keyed, totals), "key", "left"), "quality").withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    quartiles, of_words = (F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000) for c in ("log_perplexity", "log_word_perplexity"))
    bands = (scored.where(~F.col("base_failed")).groupBy(F.col("lang").alias("band_lang")).agg(quartiles.alias("q"), of_words.alias("w"))
             .select("band_lang", F.col("q")[1].alias("middle"), ((F.col("q")[2] - F.col("q")[0]) / 1.349).alias("spread"),
                     # Copies widen the lower half only.
                     F.col("w")[1].alias("word_middle"), ((F.col("w")[2] - F.col("w")[1]) / 0.6745).alias("word_spread")))
    low, high = (F.col("middle") + sign * band_width * F.greatest("spread", F.lit(0.01)) for sign in (-1, 1))
    highest = F.col("word_middle") + band_width * F.greatest("word_spread", F.lit(0.01))
    usual = F.col("log_perplexity").between(low, high) & (F.col("log_word_perplexity") <= highest)
    return scored.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"), F.exp(low).alias("lowest_perplexity"), F.exp(high).alias("highest_perplexity"),
        F.exp("log_word_perplexity").alias("word_perplexity"), F.exp(highest).alias("highest_word_perplexity"))
