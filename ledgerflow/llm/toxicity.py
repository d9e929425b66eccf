"""Toxicity by multiple-instance learning: document labels teach a model of sentences.

A sentence's chance of being toxic is logistic in its words. A document is toxic if any
sentence is (noisy-or), so labels of documents are enough for training, and the sentences
that make a document toxic can be shown.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerflow.llm.sampling import bounded_sample, held_out
from ledgerflow.llm.textarrays import ALPHANUMERIC, Texts, chunks, hash_text_spans
from ledgerflow.session import ship_package

#: The classifier is fitted on about this many labelled documents at most.
SAMPLE_DOCUMENTS = 10_000
#: A word gets a weight once it is in so many documents of the sample.
MIN_DOCUMENTS = 5
STEPS = 300
PENALTY = 3.0
_STOPS = np.zeros(256, bool)
_STOPS[[ord(mark) for mark in ".!?\n"]] = True


def sentence_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with starts and ends, each word's sentence (counted on through all texts), and each text's first word."""
    starts, ends, firsts = texts.words(ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts)), np.diff(firsts))
    place = np.cumsum(_STOPS[texts.data])[starts] + text if len(starts) else starts
    sentence = np.cumsum(np.diff(place, prepend=place[:1]) != 0) if len(place) else place
    return hash_text_spans(texts, starts, ends, fold=True), starts, ends, sentence, firsts


class SentenceModel:
    """Word weights in order of the words' hashes, and the base rate of a sentence."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, base: float):
        self.words, self.weights, self.base = words, weights, base

    def score(self, hashes: np.ndarray, sentence: np.ndarray) -> np.ndarray:
        """The chance of each sentence to be toxic. A repeated word counts once."""
        sums = np.full(int(sentence[-1]) + 1 if len(sentence) else 0, self.base)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hit = self.words[at] == hashes
            pairs = np.unique(sentence[hit].astype(np.int64) << 32 | at[hit])
            sums += np.bincount(pairs >> 32, self.weights[pairs & 0xFFFFFFFF], len(sums))
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def _collect_sample(docs: DataFrame, labels: DataFrame, sample_documents: int) -> pa.Table:
    """The sample's words by sentence; the sample's size bounds what comes to the driver."""
    chosen = bounded_sample(labels.where("toxic in (0, 1) and doc_id is not null"), sample_documents, "doc_id")
    ship_package(docs.sparkSession)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            hashes, _, _, sentence, firsts = sentence_words(texts)
            parts = list(zip(firsts[:-1], firsts[1:]))
            yield pa.RecordBatch.from_arrays([
                batch.column("toxic"), pa.array([hashes[a:b].tobytes() for a, b in parts], pa.binary()),
                pa.array([sentence[a:b].astype(np.int32).tobytes() for a, b in parts], pa.binary())], ["toxic", "words", "sentences"])

    joined = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int"))), "doc_id")
    return joined.select("toxic", "text").mapInArrow(words, "toxic int, words binary, sentences binary").toArrow()


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> SentenceModel:
    """Learn from ``labels`` (``doc_id, toxic``) and the texts they name. Without both labels present, no text is toxic."""
    sample = _collect_sample(docs, labels, sample_documents)
    toxic = sample.column("toxic").to_numpy().astype(float)
    if len(set(toxic)) < 2:
        return SentenceModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    words = [np.frombuffer(x, np.uint64) for x in sample.column("words").to_pylist()]
    order = sorted(range(len(words)), key=lambda k: (toxic[k], words[k].tobytes()))  # reruns agree
    inner = [np.frombuffer(x, np.int32) for x in sample.column("sentences").to_pylist()]
    toxic = toxic[order]
    kept, seen = np.unique(np.concatenate([np.unique(words[k]) for k in order]), return_counts=True)
    kept = kept[seen >= MIN_DOCUMENTS]
    feature, sentence, document, total = [], [], [], 0
    for row, k in enumerate(order):
        if not len(words[k]):
            continue
        own = inner[k] - inner[k][0]
        at = np.minimum(np.searchsorted(kept, words[k]), max(len(kept) - 1, 0))
        hit = kept[at] == words[k] if len(kept) else np.zeros(len(own), bool)
        pairs = np.unique((own[hit].astype(np.int64) + total) << 32 | at[hit])
        feature.append((pairs & 0xFFFFFFFF).astype(np.int32))
        sentence.append((pairs >> 32).astype(np.int32))
        document.append(np.full(own[-1] + 1, row, np.int32))
        total += own[-1] + 1
    feature, sentence, document = map(np.concatenate, (feature, sentence, document))
    weights, base = _descend(feature, sentence, document, toxic, len(kept))
    heavy = np.abs(weights) > 0.05
    return SentenceModel(kept[heavy], weights[heavy], base)


def _descend(feature: np.ndarray, sentence: np.ndarray, document: np.ndarray, toxic: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Maximise the noisy-or likelihood, less ``PENALTY`` times the weights' absolute sum, by Adam steps."""
    weights, base = np.zeros(width), -5.0
    slope, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, STEPS + 1):
        chance = 1 / (1 + np.exp(-np.clip(base + np.bincount(sentence, weights[feature], len(document)), -30, 30)))
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(toxic)))
        pull = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)[document] * chance
        gradient = np.append(np.bincount(feature, pull[sentence], width), pull.sum())
        gradient[:-1] = np.where(weights != 0, gradient[:-1] - PENALTY * np.sign(weights),
                                 np.sign(gradient[:-1]) * np.maximum(np.abs(gradient[:-1]) - PENALTY, 0))
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.2 * 0.985**step * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
        moved = weights + move[:-1]
        weights, base = np.where(weights * moved < 0, 0.0, moved), base + move[-1]
    return weights, base


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Score every document: ``doc_id, score, offending``.

    ``score`` (0 to 1) is the chance that any sentence is toxic; a text without words has
    the chance of a sentence without known words. ``offending`` holds the sentences with a
    chance of one half or more, from their first word to their last, in order. Repeated rows
    are scored alike.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            hashes, starts, ends, sentence, firsts = sentence_words(texts)
            chance = shared.value.score(hashes, sentence)
            begins = np.flatnonzero(np.diff(sentence, prepend=-1))
            text = np.searchsorted(firsts, begins, side="right") - 1
            clean = np.exp(np.bincount(text, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(texts)))
            clean[np.diff(firsts) == 0] = 1 - 1 / (1 + np.exp(-shared.value.base))
            offending: list[list[str]] = [[] for _ in range(len(texts))]
            last = np.append(begins[1:], len(starts)) - 1
            for k in np.flatnonzero(chance >= 0.5):
                offending[text[k]].append(bytes(texts.data[starts[begins[k]] : ends[last[k]]]).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 - clean), pa.array(offending, pa.list_(pa.string()))], ["doc_id", "score", "offending"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, offending array<string>")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model learned from the labels of documents not held out."""
    model = fit_toxicity_model(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
