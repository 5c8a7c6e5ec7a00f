"""Senders whose tone changed for good: the split of each sender's mails into two levels of polarity.

Every place in a sender's mails is tried as a split, from running counts and sums.
These are built piece by piece: mails are range-partitioned in order, each piece is
summed up, and a piece starts from the sums of those before it. So a sender who
writes a large part of all mail is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.addresses import mailbox_address
from mailsift.sources.workspace import Workspace


def running_totals(rows: DataFrame, group: str, order: list[str], value: str, work: Workspace) -> DataFrame:
    """``rows`` with ``number`` (from 1) and ``running``, the sum of ``value`` up to each row, in order within ``group``."""
    pieces = work.save(rows.repartitionByRange(group, *order).withColumn("piece", F.spark_partition_id()), "pieces")
    earlier = Window.partitionBy(group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = work.save(pieces.groupBy(group, "piece").agg(F.count("*").alias("rows"), F.sum(value).alias("total")).select(
        group, "piece", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("total_before")), "starts")
    within = Window.partitionBy(group, "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (pieces.withColumn("number", F.count("*").over(within)).withColumn("running", F.sum(value).over(within))
            .join(starts, [group, "piece"]).withColumn("number", F.col("number") + F.col("rows_before"))
            .withColumn("running", F.col("running") + F.col("total_before")).drop("piece", "rows_before", "total_before"))


def sentiment_shifts(parsed: DataFrame, least_side: int = 10, least_strength: float = 12.0) -> DataFrame:
    """The clearest split of every address with mails enough for two sides of ``least_side``.

    ``parsed`` has one row per mail. ``strength`` compares the difference between
    the two means with the spread of all polarities; it is 0 where all are equal. Of
    equally strong splits the earliest counts. ``shifted`` tells whether the change
    is clear enough to report.
    """
    work = Workspace(parsed.sparkSession, "sentiment-shifts")
    rows = work.save(parsed.select(mailbox_address(F.col("from")).alias("address"), "ingest_ts", "mail_id", "polarity")
                     .where("address IS NOT NULL AND polarity IS NOT NULL"), "mails")
    # A little mean is taken off first: sums of small numbers lose no digits.
    whole = work.save(rows.groupBy("address").agg(F.count("*").alias("mails"), F.avg("polarity").alias("mean"), F.var_pop("polarity").alias("spread"))
                      .where(F.col("mails") >= 2 * least_side), "senders")
    centred = work.save(rows.join(whole, "address").withColumn("off", F.col("polarity") - F.col("mean")), "centred")
    totals = running_totals(centred, "address", ["ingest_ts", "mail_id"], "off", work)

    n, before = F.col("mails"), F.col("number") - 1          # the row itself is the first after the split
    left = (F.col("running") - F.col("off")) / before
    right = -(F.col("running") - F.col("off")) / (n - before)
    strength = F.when(F.col("spread") > 0, F.round(before * (n - before) / n * (right - left) ** 2 / F.col("spread"), 9)).otherwise(F.lit(0.0))
    splits = totals.where((before >= least_side) & (n - before >= least_side)).select(
        "address", "mails", F.struct((-strength).alias("rank"), before.alias("before"), F.col("ingest_ts").alias("shift_at"),
                                     (left + F.col("mean")).alias("left"), (right + F.col("mean")).alias("right")).alias("split"))
    best = splits.groupBy("address", "mails").agg(F.min("split").alias("s"))
    return best.select("address", "mails", "s.shift_at", F.col("s.left").alias("before_mean"), F.col("s.right").alias("after_mean"),
                       F.abs("s.rank").alias("strength"), (F.abs("s.rank") >= least_strength).alias("shifted"))
