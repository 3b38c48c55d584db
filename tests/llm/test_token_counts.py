"""Token counts on long runs of white space, and the rules for tokens over a boundary."""

from __future__ import annotations

import os

import numpy as np
import pytest

from pitchline.llm.token_counts import _encoded, _encoding, count_section_tokens, section_tokens


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("blanks", [" " * 60_000, " \n\t　" * 20_000, "\n" * 70_001 + "\r"])
def test_long_runs_have_the_usual_tokens(ranks_file, blanks):
    with open(ranks_file, "rb") as file:
        encoding, _ = _encoding(file.read())
    for text in (blanks, "a" + blanks, blanks + "b c", f"don't{blanks}'s  x {blanks}\n{blanks} 1"):
        assert _encoded(encoding, text).tolist() == encoding.encode(text, disallowed_special=())


def test_texts_of_blanks_do_not_stop_the_job(spark, ranks_file):
    docs = spark.createDataFrame([(1, " " * 3_000_000), (2, "a b"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: (r.n_tokens, sum(s.n_bytes for s in r.sections)) for r in count_section_tokens(docs, ranks_file).collect()}
    assert found == {1: (3_000_000, 3_000_000), 2: (2, 3), 3: (0, 0)}
    assert count_section_tokens(docs.filter("false"), ranks_file).count() == 0


@pytest.mark.parametrize(("rule", "counts"), [("first", [2, 0, 1]), ("most", [1, 1, 1]), ("last", [1, 0, 2])])
def test_each_rule_has_its_own_owner(rule, counts):
    starts, ends = np.array([0, 3, 8]), np.array([3, 8, 9])  # the second token has 1, 3 and 1 bytes of three sections
    assert section_tokens(starts, ends, np.array([0, 4, 7]), rule).tolist() == counts
