"""Every corpus job over whole tables, against the plain restatement of its rules."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from mailsift.llm import queries
from mailsift.sources.tables import read_table

from . import brute


@pytest.fixture(params=["sf0.001", "odd"])
def tables(tables_root, request):
    return os.path.join(tables_root, request.param)


def texts(spark, tables, name="documents", key="doc_id", text="text"):
    return [tuple(r) for r in read_table(spark, tables, name).select(key, text).collect()]


def test_rule_verdicts(spark, tables):
    got = {r.doc_id: r for r in queries.rule_verdicts(spark, tables).collect()}
    docs = texts(spark, tables)
    assert len(got) == len(docs)
    for i, text in docs:
        r, want = got[i], brute.rule_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_near_duplicate_groups(spark, tables):
    want = brute.near_groups(texts(spark, tables), 3, 85)
    got = queries.near_duplicate_groups(spark, tables).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len(got) == len(want) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_benchmark_hits(spark, tables):
    want = brute.benchmark_hits(texts(spark, tables), texts(spark, tables, "benchmark", "item_id"), 10)
    got = queries.benchmark_hits(spark, tables).collect()
    assert len(got) == len(want)
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got} == {
        i: (n, hit, len(items), brute.sha(",".join(items)), hit > 0) for i, (n, hit, items) in want.items()}


def test_passage_removal(spark, tables):
    want = brute.removed_bytes(texts(spark, tables), 200)
    got = queries.passage_removal(spark, tables).collect()
    assert {tuple(r) for r in got} == {(i, n, gone, runs, brute.sha(left)) for i, (n, gone, runs, left) in want.items()}
    assert len(got) == len(want)


def test_url_verdicts(spark, tables):
    got = queries.url_verdicts(spark, tables).collect()
    pages = texts(spark, tables, "pages", "page_id", "url")
    assert Counter(tuple(r) for r in got) == Counter((i, *brute.url_verdict(u, queries.URL_RULES)) for i, u in pages)


def test_deduplicated_lines(spark, tables):
    want = brute.kept_lines(texts(spark, tables))
    got = queries.deduplicated_lines(spark, tables).collect()
    assert {tuple(r) for r in got} == {(i, n, d, brute.sha(text)) for i, (n, d, text) in want.items()}
    assert len(got) == len(want) and any(r.n_dropped for r in got)


def test_secrets(spark, tables):
    got = {r.doc_id: r for r in queries.secrets(spark, tables).collect()}
    for i, text in texts(spark, tables):
        r, want = got[i], brute.base_secrets(text)
        assert r.base_sha256 == brute.sha(",".join(want))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(x.startswith(k) for x in want) for k in ("assign", "access", "hex")]
        assert set(want) <= set(r.spans.split(",")) or not want


def test_quality_scores_hold_on_unseen_labels(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    got = {r.doc_id: r for r in queries.quality_scores(spark, tables).collect()}
    labels = [r for r in read_table(spark, tables, "labels").collect() if got[r.doc_id].held_out]
    bad = [got[r.doc_id].score for r in labels if r.quality == 0]
    good = [got[r.doc_id].score for r in labels if r.quality == 1]
    ranked = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert len(labels) > 50 and ranked > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())


def test_rule_verdicts_agree_with_labels(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    got = {r.doc_id: r for r in queries.rule_verdicts(spark, tables).collect()}
    labels = read_table(spark, tables, "labels").collect()
    bad = [got[r.doc_id].kept for r in labels if r.quality == 0]
    good = [got[r.doc_id].kept for r in labels if r.quality == 1]
    assert sum(good) / len(good) > 0.97 and sum(bad) / len(bad) < 0.3


def test_piece_encoding_round_trip(spark, tables):
    got = queries.piece_encoding(spark, tables).collect()
    docs = dict(texts(spark, tables))
    assert len(got) == len(docs)
    for r in got:
        text = docs[r.doc_id]
        assert r.round_trip is (None if text is None else True)
        assert r.n_pieces == len(r.piece_ids or ()) and (r.n_pieces > 0) == bool(text)


def test_pseudo_likelihood(spark, tables):
    got = queries.pseudo_likelihood(spark, tables).collect()
    docs = dict(texts(spark, tables))
    assert {r.doc_id: r.n_words for r in got} == {i: len((t or "").lower().split()) for i, t in docs.items()}
    assert all(r.log_likelihood < 0 if r.n_words else r.log_likelihood == 0 and r.per_word is None for r in got)
