"""Token counts of made-up texts with very long runs of blanks."""

import numpy as np
import pytest

from ledgerflow.llm import tokens


@pytest.mark.parametrize("text", ["", "a b", " " * 7000, "a" + " " * 6000 + "word\n", "a" + " \n" * 4000 + "\tb" + " " * 5000 + "c  d"])
def test_cut_runs_give_the_same_tokens(text):
    encoder, _ = tokens._encoder(tokens.read_ranks(tokens.default_rank_file()))
    assert np.array_equal(tokens.encode_whole(encoder, text), encoder.encode_to_numpy(text))


def test_a_million_blanks_before_a_word(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b")], "doc_id long, text string")
    assert [r.n_chars for r in tokens.count_section_tokens(docs, tokens.default_rank_file()).collect()] == [1_000_002]
