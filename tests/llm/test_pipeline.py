"""The whole corpus pipeline over made-up documents."""

import random
import tempfile

import corpus_pipeline


def test_pipeline_filters_and_keeps_columns(spark):
    rng = random.Random(8)
    words = {lang: ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(300)] for lang, letters in (("en", "abcdefgh"), ("de", "klmnopqr"))}
    text = lambda lang: "\n".join(" ".join(rng.choice(words[lang]) for _ in range(15)) for _ in range(6))
    docs = [(i, text(lang), lang, source) for i, (lang, source) in enumerate([("en", "a"), ("de", "b")] * 60)]
    phrase = " ".join(rng.choice(words["en"]) for _ in range(12))
    near = docs[0][1].replace("\n", " ") + " " + rng.choice(words["en"])
    docs += [(200, docs[0][1].replace("\n", " "), "en", "a"), (201, near, "en", "a"), (202, "12 34 ...", None, "a"), (203, None, None, None), (204, text("en") + "\n" + phrase, "en", "a"),
             (205, docs[1][1].splitlines()[0] + "\n" + text("de"), "de", "b")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Columns named like results of the stages must come through as they are.
    frame = spark.createDataFrame([(*d, f"s{d[0]}", d[0], f"c{d[0]}") for d in docs], "doc_id long, text string, lang string, source string, score string, n_lines long, copies string")
    frame.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", phrase)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    left = {}
    rows = frame
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, rows, folder).persist()
        left[name] = {r.doc_id: r for r in rows.collect()}
    everything = {d[0] for d in docs}
    assert everything - left["language_id"].keys() == {202, 203}
    assert left["line_dedup"].keys() == left["language_id"].keys()
    assert docs[1][1].splitlines()[0] not in left["line_dedup"][205].text and left["line_dedup"][1].text == docs[1][1]
    assert left["line_dedup"].keys() - left["near_duplicates"].keys() == {200, 201}
    assert left["near_duplicates"].keys() - left["decontamination"].keys() == {204}
    for name, found in left.items():
        assert all((r.score, r.n_lines, r.copies) == (f"s{k}", k, f"c{k}") for k, r in found.items()), name
    assert left["source_mixing"] and all(r.copies_taken > 0 for r in left["source_mixing"].values())
    assert corpus_pipeline.run(spark, folder).count() == len(left["source_mixing"])
