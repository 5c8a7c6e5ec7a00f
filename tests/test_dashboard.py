"""Dashboard panels and legends on a hand-built store."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from mailsift.operators import dashboard

UTC = dt.timezone.utc


def store(spark, rows):
    """rows: (from, has_sent_time, summary, polarity, subjectivity), oldest first."""
    out = []
    for i, (sender, timed, summ, p, s) in enumerate(rows, start=1):
        doc = {"to": "x@corp.example", "from": sender, "message": f"body {i}",
               "time_sent": f" {i} Jan 2024 10:00:00 +0000" if timed else None,
               "summary": summ, "polarity": p, "subjectivity": s}
        out.append((i, dt.datetime(2024, 1, 10, i, tzinfo=UTC), json.dumps(doc)))
    return spark.createDataFrame(out, "mail_id long, ingest_ts timestamp, message string")


ROWS = [("a", True, None, 0.1, 0.2), ("b", True, "B1", -0.4, 0.8), ("c", True, "C1", 0.8, 1.0),
        ("a", False, "A2", 0.5, 0.6), ("a", True, "A3", 0.0, 0.1)]


def test_sentiment_by_sender_and_legends(spark):
    docs = store(spark, ROWS)
    by_sender = dashboard.sentiment_by_sender(docs, None, None, 500)
    got = {r["from"]: (round(r.polarity_mean, 6), round(r.subjectivity_mean, 6), r.summary_last)
           for r in by_sender.collect()}
    assert got == {"a": (0.2, 0.3, "A2"), "b": (-0.4, 0.8, "B1"), "c": (0.8, 1.0, "C1")}
    var = dashboard.sender_variance(by_sender).first()
    assert (round(var.polarity_var, 6), round(var.subjectivity_var, 6)) == (0.24, 0.086667)
    diff = dashboard.sender_trend_diff(docs, None, None, 500).first()
    assert (round(diff.polarity_diff, 6), round(diff.subjectivity_diff, 6)) == (-0.6, 0.5)
    series = dashboard.sentiment_timeseries(docs, None, None, 500)
    mean = dashboard.series_mean(series).first()
    assert (round(mean.polarity_mean, 6), round(mean.subjectivity_mean, 6)) == (0.125, 0.525)


def test_newest_summary_option(spark):
    got = {r["from"]: r.summary_last
           for r in dashboard.sentiment_by_sender(store(spark, ROWS), None, None, 500, newest=True).collect()}
    assert got == {"a": "A3", "b": "B1", "c": "C1"}


def test_null_times_drop_after_the_cut(spark):
    series = dashboard.sentiment_timeseries(store(spark, ROWS), None, None, 2).collect()
    assert [(r.polarity, r.subjectivity) for r in series] == [(0.0, 0.1)]


def test_range_is_inclusive(spark):
    docs = store(spark, ROWS)
    start = dt.datetime(2024, 1, 10, 2, tzinfo=UTC)
    end = dt.datetime(2024, 1, 10, 4, tzinfo=UTC)
    used = dashboard.used_rows(docs, start, end, None)
    assert sorted(r.mail_id for r in used.collect()) == [2, 3, 4]


def test_feed_filters_and_positions(spark):
    docs = store(spark, ROWS)
    feed = dashboard.summary_feed(docs, None, None, 3, [("from", "=", "a")]).collect()
    assert [r.position for r in feed] == [1, 2, 3]
    assert [r.summary for r in feed] == ["A3", None, "A2"]
    assert feed[2].time_sent is None
    none = dashboard.summary_feed(docs, None, None, 5, [("message", "!~", "(?i)BODY")]).collect()
    assert none == []
    with pytest.raises(ValueError):
        dashboard.adhoc_predicate([("from", "LIKE", "a")])


def test_cut_is_a_distributed_top_k(spark):
    plan = dashboard.latest_n(store(spark, ROWS), 500)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("panel", ["sentiment_by_sender", "sentiment_timeseries", "summary_feed",
                                   "summary_feed_filtered", "sender_trend_diff"])
def test_panels_cut_with_top_k_not_a_global_sort(spark, sf001, panel):
    from mailsift.plans import reports
    plan = getattr(reports, panel)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
