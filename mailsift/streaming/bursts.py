"""Bursts of mail: runs of mails from one address that follow one another within the hour.

The stream reduces documents to who wrote which mail when, a table of small rows by
day. It can be added to forever, so a late row still joins its burst, or joins two.
Bursts are read off this table, of any days. Rows of one address within one clock
hour always belong together, so only its hours have to be put in order: however
much an address writes, these are a few thousand a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailsift.functions.addresses import mailbox_address
from mailsift.functions.records import parse_summary_docs
from mailsift.streaming import EVERY_30_SECONDS

HOUR = 3_600_000_000
ARRIVALS = "address string, mail_id long, ingest_ts timestamp, day date"


def record_arrivals(docs: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append ``address``, ``mail_id`` and ``ingest_ts`` of every stored document that has an address, once."""
    parsed = parse_summary_docs(docs, derived={"address": lambda fields: mailbox_address(fields["from"])})
    rows = parsed.where("address IS NOT NULL").select("address", "mail_id", "ingest_ts", F.to_date("ingest_ts").alias("day"))
    return (rows.writeStream.format("parquet").outputMode("append").partitionBy("day").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or EVERY_30_SECONDS)).start(folder))


def bursts(arrivals: DataFrame, least_mails: int = 2) -> DataFrame:
    """``address``, ``started_at``, ``ended_at`` and ``mails`` of every burst of ``least_mails`` different mails."""
    timed = arrivals.select("address", "mail_id", F.unix_micros("ingest_ts").alias("at")).withColumn("hour", F.floor(F.col("at") / HOUR))
    in_order = Window.partitionBy("address").orderBy("hour")
    hours = timed.groupBy("address", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= HOUR, F.lit(True))
    hours = hours.withColumn("started", F.when(opens, F.col("first"))).withColumn(
        "started", F.last("started", ignorenulls=True).over(in_order)).select("address", "hour", "started")
    return (timed.join(hours, ["address", "hour"]).groupBy("address", "started", "mail_id").agg(F.max("at").alias("last"))
            .groupBy("address", "started").agg(F.max("last").alias("last"), F.count("*").alias("mails"))
            .where(F.col("mails") >= least_mails)
            .select("address", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "mails"))
