"""Language identification by known words, backing off to character n-grams.

A word seen in training adds its log frequency in every language. An unseen word adds the
mean over its character n-grams of the greatest length of which the model knows any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from ledgerflow.llm.sampling import bounded_sample, held_out
from ledgerflow.llm.textarrays import Texts, chunks, hash_text_spans, ranges
from ledgerflow.session import ship_package

#: The classifier is fitted on about this many labelled documents at most.
SAMPLE_DOCUMENTS = 10_000
LONGEST_NGRAM = 5
#: Words and n-grams seen less often tell too little.
MIN_COUNT = 2
UNDETERMINED = "und"

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_ASCII_LETTERS = _LETTERS.copy()
_ASCII_LETTERS[0x80:] = False


class _Characters:
    """Finds the character n-grams of words."""

    def __init__(self, texts: Texts):
        self.texts = texts
        heads = (texts.data & 0xC0) != 0x80
        self.number = np.concatenate(([0], np.cumsum(heads)))
        self.at = np.append(np.flatnonzero(heads), len(texts.data))

    def ngrams(self, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-grams of the words, and how many each word has."""
        first = self.number[starts]
        counts = np.maximum(self.number[ends] - first - length + 1, 0)
        chosen = ranges(first, counts)
        return hash_text_spans(self.texts, self.at[chosen], self.at[chosen + length], fold=True), counts


def count_features(docs: DataFrame) -> DataFrame:
    """Count words (length 0) and character n-grams by language: ``(length, feature, lang, n)``."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            starts, ends, firsts = texts.words(_LETTERS)
            langs = batch.column("lang").dictionary_encode()
            lang = np.repeat(langs.indices.to_numpy(), np.diff(firsts))
            hashes, characters = hash_text_spans(texts, starts, ends, fold=True), _Characters(texts)
            for k in range(len(langs.dictionary)):
                mine = np.flatnonzero(lang == k)
                words, at, times = np.unique(hashes[mine], return_index=True, return_counts=True)
                at = mine[at]
                for length in range(LONGEST_NGRAM + 1):
                    keys, n = words, times
                    if length:
                        grams, counts = characters.ngrams(starts[at], ends[at], length)
                        keys, back = np.unique(grams, return_inverse=True)
                        n = np.bincount(back, np.repeat(times, counts), len(keys))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(keys), length, np.int32)), pa.array(keys.view(np.int64)),
                        pa.array([langs.dictionary[k].as_py()] * len(keys), pa.string()), pa.array(n.astype(np.int64))],
                        ["length", "feature", "lang", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "length int, feature long, lang string, n long")
    return counted.groupBy("length", "feature", "lang").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


class LanguageModel:
    """Sorted features with their log frequency in each language, for words and each n-gram length."""

    def __init__(self, table: pa.Table):
        lang = np.array(table.column("lang").to_pylist(), object)
        self.languages = sorted(set(lang))
        column = np.searchsorted(self.languages, lang) if len(lang) else np.zeros(0, np.int64)
        length, n = table.column("length").to_numpy(), table.column("n").to_numpy()
        feature = table.column("feature").to_numpy().view(np.uint64)
        self.levels = []
        for k in range(LONGEST_NGRAM + 1):
            own = length == k
            keys, row = np.unique(feature[own], return_inverse=True)
            counts = np.full((len(keys), len(self.languages)), 0.5)
            np.add.at(counts, (row, column[own]), n[own])
            self.levels.append((keys, np.log(counts / np.maximum(counts.sum(0), 1)).astype(np.float32)))

    def _known(self, level: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, logs = self.levels[level]
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros((0, len(self.languages)), np.float32)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        hit = keys[at] == hashes
        return hit, logs[at[hit]]

    def word_scores(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(starts), len(self.languages)), np.float32)
        hit, logs = self._known(0, hashes)
        scores[hit] = logs
        left, characters = np.flatnonzero(~hit), _Characters(texts)
        for length in range(LONGEST_NGRAM, 0, -1):
            if not len(left):
                break
            grams, counts = characters.ngrams(starts[left], ends[left], length)
            hit, logs = self._known(length, grams)
            word = np.repeat(np.arange(len(left)), counts)[hit]
            found = np.bincount(word, minlength=len(left))
            for k in range(len(self.languages)):
                scores[left, k] = np.bincount(word, logs[:, k], len(left)) / np.maximum(found, 1)
            left = left[found == 0]
        return scores

    def predict(self, texts: Texts) -> tuple[list[str], np.ndarray]:
        """Each text's likeliest language and its probability; ``und`` and 0 for texts without a letter."""
        letters = texts.count(_ASCII_LETTERS[texts.data]) > 0
        for k in np.flatnonzero(~letters & (np.diff(texts.offsets) > 0)):
            letters[k] = any(map(str.isalpha, bytes(texts.data[texts.offsets[k] : texts.offsets[k + 1]]).decode()))
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        starts, ends, firsts = texts.words(_LETTERS)
        hashes, at, back = np.unique(hash_text_spans(texts, starts, ends, fold=True), return_index=True, return_inverse=True)
        scores = self.word_scores(texts, starts[at], ends[at], hashes)
        text = np.repeat(np.arange(len(texts)), np.diff(firsts))
        totals = np.stack([np.bincount(text, scores[back, k], len(texts)) for k in range(len(self.languages))], 1)
        chances = np.exp(totals - totals.max(1, keepdims=True))
        best = totals.argmax(1)
        names = [self.languages[k] if has else UNDETERMINED for k, has in zip(best, letters)]
        return names, np.where(letters, 1 / chances.sum(1), 0.0)


def fit_language_model(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from the texts of ``labelled`` (``doc_id, text, lang``) whose ``lang`` is not null."""
    sample = bounded_sample(labelled.where("lang is not null and text is not null"), sample_documents, "doc_id", "text")
    return LanguageModel(count_features(sample).toArrow())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``, from ``text`` alone.

    A text that is null or has no letter gets ``und`` and 0, as does every text if the model
    has seen no language. Columns of these two names in ``docs`` are replaced; repeated rows
    stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            names, scores = shared.value.predict(texts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], schema.names)

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(predict, schema)


def language_report(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a model learned from the documents not held out."""
    model = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
