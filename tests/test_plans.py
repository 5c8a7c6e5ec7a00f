"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from mailsift.plans import reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_reports_prune_columns_and_aggregate_map_side(spark, sf001):
    plan = plan_of(reports.daily_sentiment(spark, sf001))
    assert "ReadSchema: struct<ingest_ts:timestamp,message:string>" in plan
    assert "partial_count" in plan and "partial_avg" in plan


def test_range_filters_reach_the_scan(spark, sf001):
    plan = plan_of(reports.summary_feed_filtered(spark, sf001))
    assert "PushedFilters: [IsNotNull(ingest_ts), GreaterThanOrEqual(ingest_ts" in plan


def test_duplicate_report_shuffles_digests_not_text(spark, sf001):
    plan = plan_of(reports.store_duplicate_report(spark, sf001))
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert shuffles and all("message" not in line for line in shuffles)
    assert "sha2" in plan


def test_newest_summary_is_one_partial_aggregate(spark, sf001):
    plan = plan_of(reports.sender_newest_summary(spark, sf001))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_spread_only_when_under_parallel(spark):
    from mailsift.operators.text_analytics import ensure_parallel
    target = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert ensure_parallel(one).rdd.getNumPartitions() == target
    wide = spark.range(100).repartition(target * 2)
    assert ensure_parallel(wide) is wide
