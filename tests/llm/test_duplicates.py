"""Near duplicates and repeated passages against brute force on small made-up texts."""

import os
import random

import numpy as np

from ledgerflow.llm import neardup, substrings
from ledgerflow.session import checkpoint_root


def _texts():
    """Groups of near copies, odd texts and repeated rows, made up for the test."""
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(6):
        base = [rng.choice(words) for _ in range(rng.randint(40, 90))]
        for copy in range(5):
            own = list(base)
            for _ in range(copy):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
    # Texts that drift away from the first step by step, each close to the one before only; all hold one passage.
    drifting, passage = [rng.choice(words) for _ in range(30)], [f"p{k}" for k in range(40)]
    for _ in range(15):
        drifting[rng.randrange(30)] = rng.choice(words)
        texts.append(" ".join(passage + drifting))
    for size in (5, 6, 7, 8):
        base = [f"s{size}w{k}" for k in range(size)]
        texts += [" ".join(own) for own in (base, [*base, "more"], ["more", *base])]
    texts += ["", None, "one", "ONE", "one two", texts[0], texts[0].upper(), "\t \n", "é" * 60, "x" + "é" * 60]
    return list(enumerate(texts, 10))


def _shingles(text):
    own = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4) if own else 0)}


def test_components_match_all_pairs(spark):
    texts = _texts()
    sets = {k: _shingles(t) for k, t in texts}
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    docs = spark.createDataFrame([*texts, (None, texts[0][1])], "doc_id long, text string")
    rows = neardup.group_near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id} == {k: (len(sets[k]), label[k]) for k in sets}
    assert [r.component_id for r in rows if r.doc_id is None] == [10]
    assert neardup.group_near_duplicates(docs.limit(0)).count() == 0


def test_similar_sets_share_a_key_with_frequent_shingles():
    rng = np.random.default_rng(2)
    holders_of = rng.integers(2, 60, 100_000)
    for _ in range(200):
        size = int(rng.integers(8, 400))
        one = rng.choice(100_000, size, replace=False)
        lost = int(rng.integers(0, size // 8 + 1))
        other = np.union1d(one[lost:], rng.choice(100_000, lost, replace=False))
        one = np.sort(one)
        both = len(np.intersect1d(one, other))
        if 100 * both < 75 * (len(one) + len(other) - both):
            continue
        keys = [neardup.prefix_keys(s.astype(np.uint64), holders_of[s], len(s), frequent=20) for s in (one, other)]
        assert np.intersect1d(*keys).size


def test_smallest_similar_sets_share_a_key():
    larger = np.arange(1, 5, dtype=np.uint64)
    for holders in ([2, 2, 2, 2], [2, 30, 30, 30], [30, 30, 30, 2], [30, 30, 30, 30]):
        for left_out in range(4):
            kept = np.arange(4) != left_out
            keys = [neardup.prefix_keys(larger[own], np.array(holders)[own], own.sum(), frequent=20) for own in (kept, np.ones(4, bool))]
            assert np.intersect1d(*keys).size


def test_passages_match_a_plain_loop(spark):
    texts = [(k, (t or "").encode()) for k, t in _texts()]
    seen, expected = {}, {}
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], doc_id) < doc_id:
                gone[at : at + 50] = b"\1" * 50
        expected[doc_id] = (len(data), sum(gone), sum(1 for run in bytes(gone).split(b"\0") if run), bytes(b for b, g in zip(data, gone) if not g))
    docs = spark.createDataFrame(_texts(), "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.remove_repeated_passages(docs).collect()}
    assert found == expected


def test_passages_of_texts_that_share_little_need_little_disk(spark):
    rng = np.random.default_rng(8)
    texts = ["".join(map(chr, rng.integers(97, 123, 5000))) for _ in range(40)]
    texts[30] = texts[30][:3000] + texts[7][1000:1200]
    before = _stored_bytes(spark)
    found = {r.doc_id: r.n_removed for r in substrings.passage_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect() if r.n_removed}
    assert found == {30: 200}
    assert _stored_bytes(spark) - before < sum(map(len, texts))


def _stored_bytes(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(root) for name in names)


def test_places_order_strings_at_any_offset():
    data = np.random.default_rng(6).integers(0, 2, 3000).astype(np.uint8) * 255
    data[1600:1900] = data[:300]
    begin = np.arange(0, 2951, 2)
    strings = [data[at : at + 50].tobytes() for at in begin]
    ordered = sorted(strings)
    assert substrings.places(data, begin).tolist() == [ordered.index(string) for string in strings]


def test_differing_bins_never_exceed_differing_shingles():
    rng = np.random.default_rng(5)
    for size in (0, 1, 30, 400, 5000):
        values = rng.integers(0, 1 << 62, size + 40).astype(np.uint64)
        one, other = values[:size], values[20:]
        bins = sum(((a ^ b) & (2**64 - 1)).bit_count() for a, b in zip(neardup.odd_bins(one), neardup.odd_bins(other)))
        assert bins <= len(np.setxor1d(one, other))


def test_a_small_map_of_marks_loses_no_chosen_text(spark):
    docs = spark.createDataFrame([*((k, f"text {k}") for k in range(300)), (None, "no id")], "doc_id long, text string")
    chosen = docs.where("doc_id % 7 = 0").select("doc_id")
    wanted = {f"text {k}" for k in range(0, 300, 7)}
    assert wanted <= {r.text for r in neardup.marked_texts(docs, chosen, words=1).collect()}
    assert {r.text for r in neardup.marked_texts(docs, chosen).collect()} == wanted
    assert neardup.marked_texts(docs, chosen.limit(0)).count() == 0
