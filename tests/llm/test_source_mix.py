"""Mixes: targets against sharing step by step, and totals near them."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from mailsift.llm.source_mix import mix_sources
from mailsift.sources.tables import read_table

from . import brute


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sources_come_near_their_targets(spark, tables_root, name):
    docs = read_table(spark, os.path.join(tables_root, name), "documents")
    given = {r.doc_id: (r.source, len(brute.words(r.text))) for r in docs.collect()}
    got = mix_sources(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for source, size in given.values():
        sizes[source] += size
    targets = brute.mix_targets(sizes, [5, 2, 1], 3)
    for r in got:
        source, size = given[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source]) and r.target == pytest.approx(targets[source])
        assert r.taken in {size * k for k in range(4)}
        taken[source] += r.taken
    assert len(got) == len(given)
    assert all(abs(taken[s] - targets[s]) < 0.03 * targets[s] for s in targets)
    assert sorted(map(tuple, mix_sources(docs.repartition(7)).collect())) == sorted(map(tuple, got))


def test_longer_documents_are_repeated_less(spark):
    docs = spark.createDataFrame([(i, "w " * (10 if i % 2 else 640), "ab"[i % 4 > 1]) for i in range(4000)],
                                 "doc_id long, text string, source string")
    copies = defaultdict(list)
    for r in mix_sources(docs, weights=[1, 3]).collect():
        copies[r.size, r.target > r.source_size].append(r.taken / r.size)
    mean = {k: sum(v) / len(v) for k, v in copies.items()}
    assert mean[640, False] < mean[10, False] < 3 and mean[640, True] < mean[10, True] <= 3


def test_odd_rows(spark):
    columns = "doc_id long, text string, source string, size string, target int"
    rows = [(1, "a b c", "x", "s", 1), (1, "a b c", "x", "s", 1), (None, "d e", None, None, None), (2, None, "x", "", 0),
            (3, "", "empty", "", 0), (4, " \t", None, "", 0)]
    got = mix_sources(spark.createDataFrame(rows, columns)).collect()
    assert sorted((r.doc_id or 0, r.size, r.source_size) for r in got) == [
        (0, 2, 2), (1, 3, 6), (1, 3, 6), (2, 0, 6), (3, 0, 0), (4, 0, 2)]
    assert len({r.taken for r in got if r.doc_id == 1}) == 1
    assert {r.target for r in got if r.doc_id == 3} == {0}
    assert mix_sources(spark.createDataFrame([], columns)).collect() == []
    assert [r.taken for r in mix_sources(spark.createDataFrame(rows[4:], columns)).collect()] == [0, 0]
