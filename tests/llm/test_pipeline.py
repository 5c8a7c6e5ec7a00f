"""The stages over the small tables, each on what its predecessor left."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from mailsift.sources.tables import read_table

from . import brute


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages(spark, tables_root, name):
    tables = os.path.join(tables_root, name)
    docs = read_table(spark, tables, "documents")
    kind, states = docs.schema.simpleString(), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.schema.simpleString() == kind
        states.append({r.doc_id: r.text for r in docs.collect()})
    good, lines, single, clean = states
    assert lines == {i: text if good[i] is not None else None
                     for i, (_, _, text) in brute.kept_lines(list(good.items())).items()}
    groups = brute.near_groups(list(lines.items()), 5, 80)
    assert set(single) == {i for i, (_, least) in groups.items() if i == least}
    items = [tuple(r) for r in read_table(spark, tables, "benchmark").select("item_id", "text").collect()]
    hits = brute.benchmark_hits(list(single.items()), items, 10)
    assert set(clean) == {i for i, (_, hit, _) in hits.items() if not hit}
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect()
    assert {r.doc_id for r in tokens} == set(clean) and all(r.round_trip in (True, None) for r in tokens)


def test_run(spark, tables_root):
    assert corpus_pipeline.run(spark, os.path.join(tables_root, "sf0.001")).count() > 0


def test_one_row_of_each_group_stays(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(5, text("a")), (5, text("a")), (2, text("a")), (7, text("b")), (7, text("b")), (None, text("c")),
            (None, text("c")), (None, text("d")), (4, text("d")), (2, text("e")), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    want = [(2, text("a")), (7, text("b")), (None, text("c")), (4, text("d")), (2, text("e")), (None, None), (8, "")]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_repeated_and_null_ids_and_clashing_columns(spark, tables_root):
    """Rows with one id and different texts are judged apart; a benchmark passage goes whatever the id."""
    tables = os.path.join(tables_root, "sf0.001")
    shared, own = "a line that more than five of these documents share with each other", "one line that only this very document holds and no other"
    leaked = read_table(spark, tables, "benchmark").where("length(text) > 100").first().text
    rows = [(i, f"{shared}\nbody {i}") for i in range(6)] + [(3, f"{own}\n{own} twice"), (None, shared), (None, leaked), (4, leaked), (4, "clean text")]
    docs = spark.createDataFrame([(i, t, 1, "x", 2, 3, "y") for i, t in rows],
                                 "doc_id long, text string, n_chars long, row_number string, n_lines int, dropped int, row string")
    left = corpus_pipeline.drop_shared_lines(spark, docs, tables)
    want = [(i, t.replace(shared + "\n", "") if i != 5 else t) for i, t in rows]
    want[7] = (None, "")
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(want, key=str)
    clean = corpus_pipeline.drop_contaminated(spark, docs, tables)
    assert clean.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted((r for r in rows if r[1] != leaked), key=str)
    assert corpus_pipeline.keep_one_of_each(spark, docs, tables).columns == docs.columns


def test_stages_without_documents(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    docs = read_table(spark, tables, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, tables)
        assert docs.collect() == []
