"""Operators on single documents and lines, against plain Python on small made-up texts."""

import hashlib
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import decontamination, language, licences, lines, mixing, quality, tokens, toxicity, wordmodel
from ledgerflow.llm.charmodel import BITS, ORDER, KneserNey

SCHEMA = "doc_id long, text string, lang string, source string"
ODD = [(1, None, None, None), (2, "", "en", "a"), (3, "\n\n", "en", "a"), (4, "12 %% 34", None, "b"), (5, "word " * 3000, "en", "b"),
       (6, "Größe: ÄÖÜ\r\nA line that repeats\n", "de", None), (7, "a LINE that repeats \nÄ line that repeats", "de", "c"),
       (8, "a line that repeats", "de", "c"), (8, "a line that repeats", "de", "c"), (None, "a line that repeats", "de", "c")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).withColumns({"n_lines": F.lit("clash"), "score": F.lit("clash")})


def test_quality_counts_and_limits(odd_docs):
    rows = {r.doc_id: r for r in quality.judge_quality(odd_docs).collect()}
    assert quality.judge_quality(odd_docs.limit(0)).count() == 0
    assert (rows[5].n_words, rows[5].n_repeat_words, rows[5].base_failed) == (3000, 3000, True)
    assert (rows[4].n_symbols, rows[4].word_chars, rows[3].n_dup_lines) == (2, 6, 0)
    assert all(rows[k].base_failed and not rows[k].kept for k in (1, 2, 3))


def test_probabilities_after_a_context_sum_to_one():
    rng = np.random.default_rng(1)
    grams, counts = np.unique(rng.integers(0, 5, (4000, ORDER)) @ (1 << BITS * np.arange(ORDER)[::-1]), return_counts=True)
    model = KneserNey(grams, counts)
    for context in (int(grams[0]) >> BITS, 63 << BITS):
        every = np.arange(1 << BITS, dtype=np.uint32) + np.uint32(context << BITS)
        assert np.exp(model.log_probabilities(every).astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_longest_ngrams_are_found_by_their_context():
    rng = np.random.default_rng(5)
    known = np.unique(np.concatenate((rng.integers(0, 1 << 24, 5000), np.arange(640, 704), [0, (1 << 24) - 1])))
    wanted = np.concatenate((known, rng.integers(0, 1 << 24, 5000))).astype(np.uint32)
    at, found = KneserNey(known, np.ones(len(known), np.int64))._find(wanted)
    assert found.tolist() == np.isin(wanted, known).tolist()
    assert known[at[found]].tolist() == wanted[found].tolist()


def test_word_perplexity_matches_plain_counts(spark):
    # Made-up texts; the last is written without blanks.
    split = {1: "the cat sat on the mat .", 2: "The cat sat on a hat .", 3: "mat the on sat cat the .", 4: "a hat", 5: "今 日 は 今 日"}
    texts = {k: t.replace(" ", "") if k == 5 else t for k, t in split.items()}
    ring = {k: [*t.lower().split(), None] for k, t in split.items()}
    total = sum(map(len, ring.values()))
    docs = spark.createDataFrame([*((k, t, "en") for k, t in texts.items()), (6, " ", "en")], "key long, text string, lang string")
    found = {r.key: r.log_word_perplexity for r in quality.score_words(docs, {None: 0, "en": total}).collect()}
    expected = {}
    for k, own in ring.items():
        words = Counter(w for other in ring if other != k for w in ring[other])
        pairs = Counter(p for other in ring if other != k for p in zip([None, *ring[other]], ring[other]))
        overall = lambda w: (words[w] + wordmodel.NEW) / (total + wordmodel.NEW * total)
        chances = [(pairs[c, w] + wordmodel.PAIR * overall(w)) / (words[c] + wordmodel.PAIR) for c, w in zip([None, *own], own)]
        expected[k] = -np.log(chances).mean()
    assert found == pytest.approx(expected)
    assert found[3] > found[1]


def test_common_words_share_no_bucket_and_keep_their_scores(spark, monkeypatch):
    # Made-up texts in which every other word is the same.
    rng = np.random.default_rng(3)
    texts = [" ".join(f"the w{x}" for x in rng.integers(0, 300, 50)) for _ in range(80)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "key long, text string, lang string")
    totals = {"en": 80 * 101}
    whole = {r.key: r.log_word_perplexity for r in quality.score_words(docs, totals).collect()}
    monkeypatch.setattr(quality, "BUCKET_TOKENS", 800)
    layout = quality.Buckets(totals, quality.common_words(docs, totals))
    assert sorted(layout.counts)[-1] == 80 * 50
    moved = [{r.bucket: r.n for r in quality.deal_tokens(docs, layout, turn, 4).groupBy("bucket").agg((F.sum(F.length("pairs")) / 4).alias("n")).collect()}
             for turn in range(4)]
    assert sum(sum(part.values()) for part in moved) == totals["en"]
    assert max(max(part.values()) for part in moved) < 1600
    assert max(sum(part.values()) for part in moved) < totals["en"] / 2
    assert {r.key: r.log_word_perplexity for r in quality.score_words(docs, totals).collect()} == pytest.approx(whole)


def test_repeated_lines_stay_in_the_first_document(odd_docs):
    found = lines.drop_repeated_lines(odd_docs)
    assert found.columns == ["doc_id", "text", "lang", "source", "score", "n_lines", "n_dropped"]
    rows = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()]
    assert len(rows) == len(ODD)
    assert (7, "Ä line that repeats", 2, 1) in rows and (6, "Größe: ÄÖÜ\r\nA line that repeats\n", 3, 0) in rows
    assert rows.count((8, "", 1, 1)) == 2 and (None, "a line that repeats", 1, 0) in rows and (1, "", 1, 0) in rows


def test_line_report_matches_a_plain_loop(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: (r.text or "").split("\n") for r in docs.collect()}
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(lines.BLANKS))
    holders = defaultdict(set)
    for doc_id, own in texts.items():
        for line in own:
            holders[key(line)].add(doc_id)
    for row in lines.line_report(docs).collect():
        own = texts[row.doc_id]
        kept = [x for x in own if len(key(x)) < 10 or min(holders[key(x)]) == row.doc_id]
        assert (row.n_lines, row.n_dropped) == (len(own), len(own) - len(kept))
        assert row.kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_languages_of_held_out_documents(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language.fit_language_model(odd_docs)
    rows = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(odd_docs, model).collect()}
    assert rows[1] == rows[2] == rows[4] == ("und", 0.0) and rows[7][0] == "de"
    nothing = language.fit_language_model(odd_docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(odd_docs, nothing).collect()} == {"und"}


def test_pipeline_keeps_texts_of_an_uncertain_language(spark, monkeypatch):
    # Made-up scores.
    found = spark.createDataFrame([(1, "la", "es", 0.4), (2, "12", "und", 0.0), (3, "the", "en", 0.9)], "doc_id long, text string, lang_pred string, score double")
    monkeypatch.setattr(corpus_pipeline, "fit_language_model", lambda docs: None)
    monkeypatch.setattr(corpus_pipeline, "identify_languages", lambda docs, model: found)
    kept = corpus_pipeline.keep_known_languages(spark, found.select("doc_id", "text"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_toxicity_of_held_out_documents(spark, sf001, odd_docs):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    pairs = toxicity.toxicity_report(docs, labels).join(labels, "doc_id").where("held_out").select("toxic", "score").collect()
    toxic, clean = ([r.score for r in pairs if r.toxic == k] for k in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.6
    # Made-up labels; without both kinds nothing is toxic.
    none = toxicity.fit_toxicity_model(odd_docs, spark.createDataFrame([(7, 1)], "doc_id long, toxic int"))
    assert all(r.score < 0.01 for r in toxicity.score_toxicity(odd_docs, none).collect())


def test_licence_sentences_follow_rules(spark):
    mit = "\n\n".join(licences.SENTENCES[k] for k in ("mit-grant", "mit-notice", "as-is"))
    texts = [(1, mit.replace(" of ", "\nof ")), (2, "Table | end\n" + licences.SENTENCES["gpl3-short"] + "\n" + licences.SENTENCES["gpl3-short"]), (3, licences.SENTENCES["as-is"]), (4, None), (5, "")]
    rows = {r.doc_id: (r.licences, r.unresolved) for r in licences.scan_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows == {1: (["MIT"], 0), 2: (["GPL-3.0-only"], 0), 3: ([], 1), 4: ([], 0), 5: ([], 0)}
    assert all(any(cue in licences.normalise(s) for cue in licences.CUES) for s in licences.SENTENCES.values())


def test_wrapped_licence_sentences_below_other_lines(spark):
    def wrapped(names, mark, width):
        return "\n".join(f"{mark} {line}".rstrip() for name in names for line in [*textwrap.wrap(licences.SENTENCES[name], width), ""])

    # Made-up headers.
    apache = """#!/bin/sh
# Copyright 2020 The Authors
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by law"""
    texts = {1: apache, 2: apache.replace("Authors\n#\n", "Authors\n"), 3: "The MIT License\n" + wrapped(["mit-grant", "mit-notice"], "", 70),
             4: "/* A title\n" + wrapped(["gpl3-grant", "gpl-copy"], " *", 60) + "\n */", 5: "Not\nReleased under the MIT License, but another."}
    rows = {r.doc_id: (r.sentences, r.licences, r.unresolved) for r in licences.scan_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert rows == {1: (["apache-grant", "apache-copy"], ["Apache-2.0"], 0), 2: (["apache-grant", "apache-copy"], ["Apache-2.0"], 0),
                    3: (["mit-grant", "mit-notice"], ["MIT"], 0), 4: (["gpl3-grant", "gpl-copy"], ["GPL-3.0-or-later"], 0), 5: ([], [], 0)}


def test_licences_with_names_and_identifiers(spark):
    bsd = "\n".join(licences.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    endorse = licences.SENTENCES["bsd-endorse"]
    # Made-up holders and headers.
    holders = ["the copyright holder", "Example Inc.", "the University of Example, its\n * Departments", "Ä"]
    texts = [f"{bsd}\n{endorse.replace('<name>', holder)}" for holder in holders]
    expected = [["BSD-3-Clause"]] * len(texts) + [["BSD-2-Clause"], ["MIT"], ["GPL-3.0-or-later"], ["MPL-2.0"], ["AGPL-3.0-or-later"], []]
    texts += [f"{bsd}\n{endorse.replace('<name>', 'word ' * 16)}", "// SPDX-License-Identifier: MIT\nint x;", "# SPDX-License-Identifier: GPL-3.0-or-later",
              "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
              licences.SENTENCES["agpl3-grant"], "SPDX-License-Identifier: MITRE"]
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.licences for r in sorted(rows)] == expected
    assert {name for _, names in licences.RULES for name in names.split()} <= licences.SENTENCES.keys()
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_benchmark_phrases(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, f"x {item.upper()}, y"), (2, "nine ten eleven"), (3, "short item"), (4, None), (5, "a short, item b short item"), (6, "seven eight nine ten five six one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([("b", item), ("a", "Short item"), ("c", None), ("d", ""), ("e", item)], "item_id string, text string")
    rows = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in decontamination.contamination_report(docs, items).collect()}
    assert rows == {1: (14, 12, 2, True), 2: (3, 0, 0, False), 3: (2, 2, 1, True), 4: (0, 0, 0, False), 5: (6, 4, 1, True), 6: (10, 0, 0, False)}
    near = decontamination.find_benchmark(docs, items)[1].where("kind = 'proximity'").select("item_id").distinct().collect()
    assert sorted(r.item_id for r in near) == ["b", "e"]
    assert not any(r.contaminated for r in decontamination.contamination_report(docs, items.limit(0)).collect())


def test_batches_of_benchmark_text_agree_on_documents(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"word{k} and more{k}") for k in range(40)], "doc_id long, text string")
    items = spark.createDataFrame([(str(k), f"word{k} and more{k}") for k in range(0, 40, 3)], "item_id string, text string")
    build, parts = decontamination.build_index, iter(range(2, 99))
    monkeypatch.setattr(decontamination, "BATCH_BYTES", 100)
    monkeypatch.setattr(decontamination, "build_index", lambda docs, terms: build(docs.repartition(next(parts)), terms))
    rows = decontamination.contamination_report(docs, items).collect()
    assert {r.doc_id: r.n_hit for r in rows} == {k: 0 if k % 3 else 3 for k in range(40)}


def test_exact_phrases_longer_than_the_reach_of_near_matches(spark):
    item = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, f"x {item} y"), (2, item.replace("w30 ", ""))], "doc_id long, text string")
    found = decontamination.find_benchmark(docs, spark.createDataFrame([("a", item)], "item_id string, text string"), window=50)[1].collect()
    assert [(r.kind, r.start, r.stop) for r in found] == [("phrase", 1, 61)]


def test_mix_meets_targets(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    mixed = mixing.mixture_report(docs).join(docs.select("doc_id", "source"), "doc_id")
    assert mixed.where("taken > 2 * size").isEmpty()
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert row.taken == pytest.approx(row.target, rel=0.02)
    assert mixing.mix_sources(odd_docs).count() == len(ODD)
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_section_tokens_sum_to_the_whole_text(spark, tmp_path):
    import base64

    # A made-up vocabulary: all bytes, and a newline joined with what follows.
    ranks = tmp_path / "ranks"
    ranks.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % k for k, t in enumerate([*(bytes([b]) for b in range(256)), b"\n\n"])))
    docs = spark.createDataFrame([(1, "ab\n\ncd\n"), (2, None), (3, "")], "doc_id long, text string")
    rows = [tuple(r) for r in tokens.count_section_tokens(docs, str(ranks)).orderBy("doc_id", "section").collect()]
    assert rows[-2:] == [(2, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    assert sum(r[3] for r in rows if r[0] == 1) in (6, 7) and sum(r[2] for r in rows if r[0] == 1) == 7
    with pytest.raises(ValueError):
        tokens.count_section_tokens(docs, str(ranks), "other")
