"""Token alignment against a plain byte-by-byte version on small made-up texts."""

import hashlib
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import alignment
from ledgerflow.llm.jobs import tokenizer_pair_files

TEXTS = ["A plain line.", "A plain line, and another one", "", None, "Straße, naïve café 東京 🙂", " two  blanks\n\n\tand a tab ", "<s> </s> <|endoftext|> are text", "a▁b is not given back",
         "x" * 3000, " " * 12000 + "end", "A plain line.", "tokenizers tokenise tokenization " * 40]


def plain_alignment(tokenizers, texts):
    """Every document's links and groups, found from the owner of each byte."""
    found = []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = tokenizers.safe.encode(whole.decode(), add_special_tokens=False).ids
        b = tokenizers.pieces.encode(text or "")
        if b"".join(tokenizers.a_bytes[i] for i in a) != whole or b"".join(tokenizers.b_bytes[i] for i in b) != whole:
            a = b = []
        owner = lambda ids, table: [k for k, i in enumerate(ids) for _ in table[i]]
        a_owner, b_owner = owner(a, tokenizers.a_bytes), owner(b, tokenizers.b_bytes)
        links = sorted(set(zip(a_owner, b_owner)))
        groups, start = [], 0
        for at in range(1, len(a_owner) + 1):
            if at == len(a_owner) or (a_owner[at] != a_owner[at - 1] and b_owner[at] != b_owner[at - 1]):
                groups.append("|".join(",".join(str(ids[k]) for k in sorted(set(own[start:at]))) for ids, own in ((a, a_owner), (b, b_owner))))
                start = at
        found.append((len(a), len(b), groups, [(a[i], b[j]) for i, j in links]))
    return found


@pytest.fixture(scope="module")
def tokenizers():
    byte_vocabulary, piece_model = tokenizer_pair_files()
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_model, "rb") as b:
        return alignment.TokenizerPair(a.read(), b.read())


def test_alignment_equals_plain_version(spark, tokenizers):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string, part int").repartition(3)
    found = plain_alignment(tokenizers, TEXTS)
    holders = Counter(pair for *_, links in found for pair in set(links))
    highest = defaultdict(int)
    for (a, _), count in holders.items():
        highest[a] = max(highest[a], count)
    expected = [(i, n_a, n_b, len(groups), len(links), sum(holders[p] == highest[p[0]] for p in links), sum(holders[p] for p in links),
                 hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, (n_a, n_b, groups, links) in enumerate(found)]
    assert sorted(map(tuple, alignment.alignment_report(docs, *tokenizer_pair_files()).collect())) == expected
    assert [expected[i][1:] for i in (2, 3, 7)] == [(0, 0, 0, 0, 0, 0, "")] * 3
    translated = {(r.a_id, r.b_id): r.documents for r in alignment.token_translations(docs, *tokenizer_pair_files()).collect()}
    assert translated == dict(holders)


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_report(docs, *tokenizer_pair_files()).count() == 0


def test_both_encoders_of_the_byte_vocabulary_agree(tokenizers):
    for text in filter(None, TEXTS):
        assert tokenizers.fast.encode_ordinary(text.strip()) == tokenizers.safe.encode(text.strip(), add_special_tokens=False).ids


def test_texts_aligned_together_do_not_mix(tokenizers):
    together, alone = alignment._Part(0), alignment._Part(0)
    together.add(list(range(len(TEXTS))), TEXTS, tokenizers)
    for i, text in enumerate(TEXTS):
        alone.add([i], [text], tokenizers)
    assert together.rows == alone.rows
    for name in ("pairs", "times"):
        assert [v.tolist() for v in getattr(together, name)] == [v.tolist() for v in getattr(alone, name)]
