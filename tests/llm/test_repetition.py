"""Periodic runs against a plain search over all periods, on small made-up texts."""

import hashlib

import numpy as np
import pytest

from ledgerflow.llm import repetition


def plain_runs(words, shortest):
    """Every maximal stretch under its smallest period: start, period, end."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(shortest, 2 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted((start, period, end) for (start, end), period in found.items())


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_of_random_words_equal_plain_search(shortest):
    rng = np.random.default_rng(shortest)
    for _ in range(300):
        texts = [rng.integers(0, rng.integers(1, 5), rng.integers(0, 70)) for _ in range(3)]
        for words in texts:
            if len(words) > 4 and rng.random() < 0.7:
                a, period = rng.integers(0, len(words) // 2), rng.integers(1, len(words) // 4 + 1)
                words[a:] = words[a + np.arange(len(words) - a) % period]
        firsts = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        starts, ends, periods = repetition.find_runs(np.concatenate(texts).astype(np.uint64), firsts, shortest)
        expected = [(s + first, p, e + first) for words, first in zip(texts, firsts.tolist()) for s, p, e in plain_runs(words.tolist(), shortest)]
        assert list(zip(starts.tolist(), periods.tolist(), ends.tolist())) == expected


def test_joint_of_two_periodic_stretches():
    # Made-up words: the whole is twice "abababa", though each half has period two.
    words = np.array([ord(c) for c in "b" + "abababa" * 2 + "b"], np.uint64)
    assert (1, 15, 7) in set(zip(*(v.tolist() for v in repetition.find_runs(words, np.array([0, len(words)]), 2))))


def test_report_covers_odd_texts(spark):
    line = "the same\twords come again "
    texts = [None, "", " \n", "one two three", line * 4, "Ä x " * 9 + "end", line * 4, "start " + "na " * 5000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = sorted(map(tuple, repetition.repetition_report(docs).collect()), key=lambda r: r[0])
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    kept = {4: "the same words come again", 5: "Ä x end", 6: "the same words come again", 7: "start na"}
    longest = {4: (0, 20, 5, 4000), 5: (0, 18, 2, 9000), 6: (0, 20, 5, 4000), 7: (1, 5000, 1, 5000000)}
    for i, text in enumerate(texts):
        run = longest.get(i, (None,) * 4)
        listed = "%d,%d,%d\n" % run[:3] if i in longest else ""
        assert rows[i] == (i, int(i in longest), *run, digest(listed), digest(kept.get(i, " ".join((text or "").split()))))
    assert repetition.repetition_report(docs.limit(0)).count() == 0
    assert sorted(map(tuple, repetition.periodic_runs(docs).collect()))[0] == (4, 0, 20, 5)
