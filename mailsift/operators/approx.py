"""Approximate statistics that stay cheap over the whole store.

* distinct senders: HyperLogLog++ (``approx_count_distinct``), a fixed-size
  sketch per group merged across tasks;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), also merged
  across tasks, with rank error about 1/accuracy of the group size;
* heavy senders: per-sender counts with map-side partial aggregation, then a
  threshold against the total row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.store_reports import utc_month, with_lag

QUANTILE_ACCURACY = 10_000


def distinct_senders_approx(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (parsed.groupBy(utc_month(F.col("ingest_ts")).alias("month"))
            .agg(F.approx_count_distinct("from", rsd).alias("senders_est")))


def polarity_quantiles_approx(parsed: DataFrame, min_scored: int = 20) -> DataFrame:
    q = F.percentile_approx("polarity", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (parsed.where(F.col("polarity").isNotNull()).groupBy("from")
            .agg(F.count(F.lit(1)).alias("n_scored"), q.alias("q"))
            .where(F.col("n_scored") >= min_scored)
            .select("from", "n_scored", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def delivery_lag_quantiles_approx(parsed: DataFrame) -> DataFrame:
    q = F.percentile_approx("lag", [0.5, 0.99], QUANTILE_ACCURACY)
    return (with_lag(parsed).groupBy(utc_month(F.col("ingest_ts")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")))


def heavy_senders(parsed: DataFrame, share: float = 0.01) -> DataFrame:
    """Senders with at least ``share`` of all rows.

    One scan: per-sender counts (null sender included, as its own group) are
    aggregated once and persisted; the total is the sum of those counts, so
    the store is not read twice."""
    counts = parsed.groupBy("from").agg(F.count(F.lit(1)).alias("mails_est")).persist()
    total = counts.agg(F.sum("mails_est").alias("n")).first()["n"] or 0
    return (counts.where(F.col("from").isNotNull() & (F.col("mails_est") >= F.lit(share * total)))
            .select("from", "mails_est"))
