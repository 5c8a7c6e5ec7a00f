"""Statistics of any range of days from one small row per day.

A day's row holds exact counts and sums, a HyperLogLog sketch of its senders and a
KLL sketch of its polarities. Sketches of days can be merged, so a range of days
is answered without reading its mails, and late documents are merged into the
rows of their days. A row stays below some 30 KB, however many mails the day has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailsift.functions.records import parse_summary_docs
from mailsift.sources import store
from mailsift.streaming import EVERY_30_SECONDS

#: Standard error 0.8 % of the number of senders.
SENDER_BITS = 14
#: Ranks within 0.4 % of the number of scores, in 99 of 100 cases.
SCORE_ITEMS = 800
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def summarize_days(parsed: DataFrame) -> DataFrame:
    """One row per UTC day of ``ingest_ts``."""
    return parsed.groupBy(F.to_date("ingest_ts").alias("day")).agg(
        F.count("*").alias("mails"), F.count("polarity").alias("scored"), F.sum("polarity").alias("polarity_sum"),
        F.hll_sketch_agg("from", SENDER_BITS).alias("senders"), F.kll_sketch_agg_double("polarity", SCORE_ITEMS).alias("polarities"))


def _merged() -> list:
    """Aggregates that make one row of several."""
    return [F.sum("mails").alias("mails"), F.sum("scored").alias("scored"), F.sum("polarity_sum").alias("polarity_sum"),
            F.hll_union_agg("senders").alias("senders"), F.kll_merge_agg_double("polarities", SCORE_ITEMS).alias("polarities")]


def add_documents(docs: DataFrame, root: str, load: int) -> None:
    """Merge stored documents into the day rows under ``root``; the table changes at once.

    ``load`` numbers the loads. One that is already in the table is not added again.
    """
    spark = docs.sparkSession
    days = summarize_days(parse_summary_docs(docs))
    current = store.read_version(spark, root)
    if current:
        table = spark.read.parquet(current)
        if not table.where(F.col("load") >= load).isEmpty():
            return
        days = table.drop("load").unionByName(days).groupBy("day").agg(*_merged())
    store.publish_version(spark, days.withColumn("load", F.lit(load)).coalesce(1), root, None)


def summarize_stream(docs: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the day rows under ``root`` up to date with a stream of stored documents."""
    return (docs.writeStream.foreachBatch(lambda batch, number: add_documents(batch, root, number))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_30_SECONDS)).start())


def range_statistics(spark: SparkSession, root: str, ranges: list[int]) -> DataFrame:
    """Statistics of the last ``ranges`` days, each ending with the latest day there is.

    Columns: ``days``, ``mails``, ``polarity_mean``, ``senders_est``, and the
    approximate quantiles ``p10``, ``p50`` and ``p90``; these and the mean are null
    without scores. An empty table gives no rows.
    """
    current = store.read_version(spark, root)
    if current is None:
        return spark.createDataFrame([], "days int, mails long, polarity_mean double, senders_est long, p10 double, p50 double, p90 double")
    table = spark.read.parquet(current)
    last = table.agg(F.max("day")).first()[0]
    reached = F.explode(F.filter(F.array(*map(F.lit, ranges)), lambda n: F.col("day") > F.date_sub(F.lit(last), n)))
    merged = table.select("*", reached.alias("days")).groupBy("days").agg(*_merged())
    quantile = lambda q: F.when(F.col("scored") > 0, F.kll_sketch_get_quantile_double("polarities", F.lit(q)))
    return merged.select("days", "mails", (F.col("polarity_sum") / F.nullif("scored", F.lit(0))).alias("polarity_mean"),
                         F.hll_sketch_estimate("senders").alias("senders_est"), *(quantile(q).alias(n) for n, q in QUANTILES.items()))
