"""Approximate statistics stay within their stated error against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailsift.functions.records import parse_summary_docs
from mailsift.operators.store_reports import utc_month, with_lag
from mailsift.plans import reports
from mailsift.sources.tables import read_table

def _rank_ok(values: list[float], q: float, v: float) -> bool:
    values = sorted(values)
    n = len(values)
    return any(abs(i - q * n) <= 0.01 * n + 1 for i, x in enumerate(values, start=1) if x == v)

@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_distinct_senders_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    parsed = parse_summary_docs(read_table(spark, tables_dir, "summary_docs"))
    exact = {r.month: r.n for r in parsed.groupBy(utc_month(F.col("ingest_ts")).alias("month"))
             .agg(F.countDistinct("from").alias("n")).collect()}
    got = {r.month: r.senders_est for r in reports.distinct_senders_approx(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n

def test_polarity_quantiles_within_rank_error(spark, sf001):
    parsed = parse_summary_docs(read_table(spark, sf001, "summary_docs")).where(F.col("polarity").isNotNull())
    values = {}
    for r in parsed.select("from", "polarity").collect():
        values.setdefault(r["from"], []).append(r.polarity)
    got = reports.polarity_quantiles_approx(spark, sf001).collect()
    assert {r["from"] for r in got} == {k for k, v in values.items() if len(v) >= 20}
    for r in got:
        vs = values[r["from"]]
        assert r.n_scored == len(vs)
        for q, v in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            assert _rank_ok(vs, q, v)

def test_delay_quantiles_within_rank_error(spark, sf001):
    lags = {}
    for r in with_lag(parse_summary_docs(read_table(spark, sf001, "summary_docs"))).select(
            utc_month(F.col("ingest_ts")).alias("m"), "lag").collect():
        lags.setdefault(r.m, []).append(r.lag)
    got = reports.delivery_lag_quantiles_approx(spark, sf001).collect()
    assert {r.month for r in got} == set(lags)
    for r in got:
        assert r.n == len(lags[r.month])
        assert _rank_ok(lags[r.month], 0.5, r.p50) and _rank_ok(lags[r.month], 0.99, r.p99)

def test_heavy_senders_bounds(spark, sf001):
    parsed = parse_summary_docs(read_table(spark, sf001, "summary_docs"))
    n = parsed.count()
    counts = {r["from"]: r.c for r in parsed.where(F.col("from").isNotNull())
              .groupBy("from").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["from"]: r.mails_est for r in reports.heavy_senders_approx(spark, sf001).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.009 * n and abs(e - counts[s]) <= 0.001 * n for s, e in got.items())
