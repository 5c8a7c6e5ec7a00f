"""Scores of words that share an entry of the network."""

from __future__ import annotations

from math import log
from zlib import crc32

import pytest

from mailsift.llm import lm_scoring
from mailsift.llm.lm_scoring import FREQUENT, SHARED


@pytest.mark.parametrize("rare", [1, lm_scoring.RARE])
def test_words_of_one_entry_differ_by_their_counts(spark, rare):
    entry = lambda w: crc32(w.encode()) % SHARED
    seen, once, unseen = [w for w in (f"w{i}" for i in range(10_000)) if entry(w) == 7][:3]
    common = [f"common{i}" for i in range(FREQUENT)]
    corpus = [(1, " ".join(common * 9)), (2, f"{seen} " * 5), (3, once)]
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    model = lm_scoring.train(table(corpus), rare=rare)
    asked = [(1, seen.upper()), (1, once), (None, unseen), (None, None), (5, f"{seen} {common[0]} {seen}")]
    got = {(r.doc_id, r.n_words, round(r.log_likelihood, 4)) for r in lm_scoring.score(table(asked), *model).collect()}
    assert len(got) == 5 and (None, 0, 0) in got
    a, b = sorted((x for i, _, x in got if i == 1), reverse=True)
    c = next(x for i, n, x in got if i is None and n)
    assert a - b == pytest.approx(log(6 / 2), abs=1e-3) and b - c == pytest.approx(log(2), abs=1e-3)
