"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from mailsift.llm.periodic_runs import collapse_runs, find_runs
from mailsift.sources.tables import read_table

from . import brute


def test_runs_of_random_sequences():
    made = random.Random(7)
    for _ in range(1500):
        words = [made.randrange(made.choice([1, 2, 3])) for _ in range(made.randrange(50))]
        block = [made.randrange(3) for _ in range(made.randrange(1, 9))]
        words += block * made.randrange(7) + words[:5]
        found = find_runs(np.array(words, np.int64))
        assert [tuple(r) for r in np.stack(found, axis=1).tolist()] == brute.periodic_runs(words)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_texts_of_the_tables(spark, tables_root, name):
    docs = read_table(spark, os.path.join(tables_root, name), "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    got = collapse_runs(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        assert ([tuple(x) for x in r.runs], r.collapsed) == brute.collapsed(texts[r.doc_id])


def test_odd_rows(spark):
    long = "so it goes " * 60_000
    texts = [None, "", " \n", "one", "ha " * 6, "a b " * 4 + "c d " * 4, "x y x y x y", long, long]
    docs = spark.createDataFrame([(i % 3 or None, t, 0, "r") for i, t in enumerate(texts)], "doc_id int, text string, key int, runs string")
    got = collapse_runs(docs).collect()
    want = [(r.doc_id, *brute.collapsed(r.text)) for r in docs.collect() if r.text != long]
    want += [(i % 3 or None, [(0, 180_000, 3)], "so it goes") for i in (7, 8)]
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=str) == sorted(want, key=str)
    most = {r.collapsed: r.most_repeated for r in got}
    assert tuple(most["a b c d"]) == (0, 8, 2) and most["one"] is None and tuple(most["ha"]) == (0, 6, 1)
    assert collapse_runs(docs.limit(0)).collect() == []
