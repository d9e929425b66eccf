"""Personal data in made-up texts: patterns against plain regular expressions, and what the random field adds."""

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerflow.llm import personaldata
from ledgerflow.llm.personaldata import KINDS, LABELS, OTHER, Graph, RandomField

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
# Made-up numbers that pass the check digit, and addresses below reserved names.
CARDS = ["4539578763621486", "4485275742308327", "4716461583322103"]


def card_number(rng):
    body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(body + d for d in "0123456789" if personaldata.luhn(body + d))


@pytest.fixture(scope="module")
def field(spark):
    rng = random.Random(3)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    kinds = [lambda: f"jo{number(2)}@mail.example.com", lambda: f"10.{number(2)}.0.1".replace(".0", ".7"), lambda: card_number(rng), lambda: f"+1 ({number(3)}) 555-{number(4)}",
             lambda: number(2), lambda: number(4), lambda: "in 2024"]
    texts = [f"some words {rng.choice(kinds)()} and more of them, {rng.choice(kinds)()} in the end" for _ in range(600)]
    return personaldata.fit_random_field(spark.createDataFrame([(t,) for t in texts], "text string"))


def found(spark, field, *texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    rows = sorted(personaldata.find_personal_data(docs, field).collect(), key=lambda r: r.doc_id)
    return [[(x.kind, (texts[r.doc_id] or "")[x.start : x.end], x.by_pattern) for x in r.found] for r in rows]


def test_patterns_equal_plain_expressions():
    rng = random.Random(1)
    for _ in range(4000):
        text = "".join(rng.choice(rng.choice(["0123456789", "ab@. ", "+-().", "@.a-_%+", "0123456789 -"])) for _ in range(rng.randint(0, 60)))
        plain = sorted((m.start(), kind, m.end()) for kind, p in enumerate(PLAIN) for m in re.finditer(p, text) if personaldata.is_valid(kind, m.group()))
        assert personaldata.pattern_spans(text) == plain


def test_random_field_adds_what_patterns_miss(spark, field):
    a, b = card_number(random.Random(5)), card_number(random.Random(6))
    assert found(spark, field, f"paid with {a} {b} today", "call +1 (555) 555-0100 10.7.7.1 now", f"{a} and again {'.'.join(a[i:i + 4] for i in range(0, 16, 4))}") == [
        [("card", a, False), ("card", b, False)],
        [("phone", "+1 (555) 555-0100", False), ("ip", "10.7.7.1", True)],
        [("card", a, True), ("card", ".".join(a[i : i + 4] for i in range(0, 16, 4)), False)]]
    assert found(spark, field, "write to jo12@mail.example.com or jo12 (at) mail (dot) example (dot) com") == [
        [("email", "jo12@mail.example.com", True), ("email", "jo12 (at) mail (dot) example (dot) com", False)]]


def test_clean_and_odd_texts(spark, field):
    wrong = CARDS[0][:-1] + str((int(CARDS[0][-1]) + 1) % 10)
    texts = ["in 2024 we sold 12 of 4500", None, "", "@ 1 (2) 3-4", f"number {wrong} is no card", "7 " * 5000]
    assert found(spark, field, *texts) == [[]] * len(texts)


def test_report_counts_pattern_matches_only(spark, field):
    a, b = card_number(random.Random(5)), card_number(random.Random(6))
    docs = spark.createDataFrame([(i, f"é {a} word jo@example.com") for i in range(50)] + [(50, f"{a} {b}"), (51, None), (51, None)], "doc_id long, text string")
    rows = sorted(map(tuple, personaldata.personal_data_report(docs).collect()))
    listed = "card:2:18,email:24:38"
    assert rows[0] == (0, 1, 0, 1, 0, hashlib.sha256(listed.encode()).hexdigest(), listed)
    assert rows[50][1:6] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest()) and rows[50][6] == "card:0:16,card:17:33"
    assert rows[51] == rows[52] == (51, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert personaldata.personal_data_report(docs.limit(0)).count() == 0


def test_message_passing_is_exact_on_a_chain():
    rng = np.random.default_rng(0)
    field = RandomField(rng.normal(size=(len(personaldata.FEATURES), LABELS)), rng.normal(size=(2, LABELS, LABELS)))
    graph = Graph(np.arange(4), np.arange(4), 4, np.array([(0, 1, 0), (1, 2, 1), (2, 3, 0)]))
    score = np.zeros((LABELS,) * 4)
    for labels in np.ndindex(*score.shape):
        score[labels] = sum(field.features[i, x] for i, x in enumerate(labels)) + sum(field.pairs[k, labels[a], labels[b]] for a, b, k in graph.edges)
    chance = np.exp(score) / np.exp(score).sum()
    pieces, edges = field.beliefs(graph, 200)
    assert np.allclose(np.exp(pieces[1]), chance.sum(axis=(0, 2, 3)), atol=0.01)
    assert np.allclose(np.exp(edges[1]), chance.sum(axis=(0, 3)), atol=0.01)
    assert OTHER == len(KINDS)
