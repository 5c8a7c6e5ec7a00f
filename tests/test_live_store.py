"""Live views of the store against the same results from all documents, with documents arriving in several parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailsift.functions.records import parse_summary_docs
from mailsift.operators import dashboard, day_sketches
from mailsift.sources.tables import read_table
from mailsift.streaming import AVAILABLE_NOW, live_panel


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def parts(spark, tables, folder, run, count=3):
    """Add a part of the stored documents to ``folder``, run, and so on; yields all documents so far."""
    docs = read_table(spark, tables, "summary_docs").withColumn("part", F.xxhash64("mail_id", "ingest_ts") % count)
    spark.createDataFrame([], docs.drop("part").schema).write.parquet(folder)
    for k in range(count):
        docs.where(F.abs("part") == k).drop("part").coalesce(1).write.mode("append").parquet(folder)
        run(spark.readStream.schema(docs.drop("part").schema).parquet(folder)).awaitTermination()
        yield spark.read.parquet(folder)


def test_panel_equals_the_batch_panel(spark, tables, scratch):
    run = lambda docs: live_panel.keep_newest(docs, f"{scratch}/panel", f"{scratch}/checkpoint", 100, trigger=AVAILABLE_NOW)
    for docs in parts(spark, tables, f"{scratch}/docs", run):
        got = live_panel.panel_documents(spark, f"{scratch}/panel")
        assert got.count() == 100
        want = dashboard.sentiment_by_sender(docs, None, None, 100)
        assert sorted(map(repr, dashboard.sentiment_by_sender(got, None, None, 100).collect())) == sorted(map(repr, want.collect()))


def test_ranges_of_days_within_their_errors(spark, tables, scratch):
    run = lambda docs: day_sketches.summarize_stream(docs, f"{scratch}/days", f"{scratch}/checkpoint", AVAILABLE_NOW)
    for docs in parts(spark, tables, f"{scratch}/docs", run):
        pass
    day_sketches.add_documents(docs, f"{scratch}/days", 0)          # repeated after a stop: adds nothing
    rows = parse_summary_docs(docs).select(F.to_date("ingest_ts").alias("day"), "from", "polarity").collect()
    last, ranges = max(r.day for r in rows), [1, 7, 45, 366, 5000]
    got = {r.days: r for r in day_sketches.range_statistics(spark, f"{scratch}/days", ranges).collect()}
    assert sorted(got) == ranges
    for days, r in got.items():
        inside = [x for x in rows if (last - x.day).days < days]
        scores = sorted(x.polarity for x in inside if x.polarity is not None)
        senders = {x["from"] for x in inside} - {None}
        assert r.mails == len(inside) and abs(r.senders_est - len(senders)) <= 0.05 * len(senders)
        assert r.polarity_mean == (pytest.approx(sum(scores) / len(scores)) if scores else None)
        for q, value in zip((0.1, 0.5, 0.9), (r.p10, r.p50, r.p90)):
            at = [i for i, x in enumerate(scores, 1) if x == value]
            assert min(abs(i - q * len(scores)) for i in at) <= 0.02 * len(scores) + 1 if scores else value is None


def test_nothing_stored_yet(spark, scratch):
    assert day_sketches.range_statistics(spark, f"{scratch}/none", [7]).collect() == []
    assert live_panel.panel_documents(spark, f"{scratch}/none").collect() == []
