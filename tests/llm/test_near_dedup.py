"""The filter that keeps texts without candidates out of the shuffle."""

import pytest

from mailsift.llm.near_dedup import likely_among


@pytest.mark.parametrize("slots", [1 << 15, 1 << 20])
def test_filter_keeps_every_listed_row(spark, slots):
    rows = spark.range(20_000).selectExpr("id as node", "cast(id as string) as text")
    listed = spark.range(0, 20_000, 7).toDF("node")
    kept = {r.node for r in likely_among(rows, "node", listed, slots).collect()}
    assert kept >= set(range(0, 20_000, 7))
    assert len(kept) < 5_000                     # 2,858 are listed


def test_filter_with_nothing_listed_and_null_keys(spark):
    rows = spark.createDataFrame([(None, "a"), ("x", None), ("x", "b")], "node string, text string")
    assert not likely_among(rows, "node", rows.where("false").select("node")).count()
    assert likely_among(rows, "node", rows.select("node").where("node = 'x'")).where("node = 'x'").count() == 2
