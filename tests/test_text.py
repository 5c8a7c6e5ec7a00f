"""Text jobs against plain-Python statements of their rules."""

from __future__ import annotations

import pytest

from mailsift.functions.wordlists import stop_word_list
from mailsift.operators import text_analytics as ta
from mailsift.sources.tables import read_table
from tests import brute

EXAMPLE = "It is late. The budget is ready. The budget review is in the project plan. The project plan is late."
EXAMPLE_STOPS = ["the", "is", "in", "it"]


def units_of(spark, texts):
    rows = [(i, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "mail_id long, ingest_ts timestamp, message string")


def test_worked_example(spark):
    units = units_of(spark, [EXAMPLE])
    phrases = ta.textrank_keyphrases(units, EXAMPLE_STOPS).orderBy("rank").collect()
    assert [(p.phrase, round(p.score, 6)) for p in phrases] == [
        ("project plan", 0.471498), ("budget review", 0.354626)]
    summ = ta.extractive_summaries(units, EXAMPLE_STOPS).first().summary
    assert summ == "The budget review is in the project plan.The project plan is late."


def test_edge_texts(spark):
    texts = ["", "One sentence only.", "a . 1 2 3 ! ?", "Il la le. Di da."]
    got = {r.mail_id: r.summary for r in ta.extractive_summaries(
        units_of(spark, texts), EXAMPLE_STOPS + ["il", "la", "le", "di", "da"]).collect()}
    assert got[0] == ""
    assert got[1] == "One sentence only."
    assert got[2] == "a .1 2 3 !"
    assert got[3] == "Il la le.Di da."
    none = ta.textrank_keyphrases(units_of(spark, texts), EXAMPLE_STOPS + ["il", "la", "le", "di", "da"])
    assert {r.mail_id for r in none.collect()} == {1}


def test_lexicon_induction_matches_brute_force(spark, sf001):
    from collections import Counter

    from mailsift.plans import labels as label_jobs
    stops = set(stop_word_list(read_table(spark, sf001, "stop_words")))
    lex_words = {r.word.strip().lower() for r in read_table(spark, sf001, "sentiment_lexicon").collect()}
    votes = {}
    for r in read_table(spark, sf001, "mail_ratings").collect():
        if r.polarity_label is not None:
            votes.setdefault(r.mail_id, []).append(r.polarity_label)
    majority = {}
    for mail, vs in votes.items():
        top = Counter(vs).most_common()
        if len(top) == 1 or top[0][1] > top[1][1]:
            majority[mail] = top[0][0]
    first = {}
    for d in read_table(spark, sf001, "summary_docs").collect():
        key = (d.ingest_ts, d.message)
        if d.mail_id not in first or key < first[d.mail_id]:
            first[d.mail_id] = key
    per_word = {}
    for mail, label in majority.items():
        if mail not in first:
            continue
        body = brute.parse_body(first[mail][1])
        if body is None:
            continue
        words = {t for s in brute.sentences(body) for t in brute.tokens(s) if brute.kept(t, stops)}
        for w in words:
            per_word.setdefault(w, []).append(label)
    want = {w: (len(ls), sum(ls) / len(ls), w in lex_words) for w, ls in per_word.items() if len(ls) >= 20}
    got = {r.word: (r.mails, r.mean_label, r.in_lexicon) for r in label_jobs.lexicon_induction(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for w in want:
        assert got[w][0] == want[w][0] and got[w][2] == want[w][2]
        assert got[w][1] == pytest.approx(want[w][1])
