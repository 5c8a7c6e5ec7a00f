"""Conversations in a mailbox: threads of mails that answer one another, and reply times.

Both take mail headers: ``mail_id``, ``sent_at``, ``from``, ``to`` (array) and
``reply_to``. Rows with the same mail_id are copies of one mail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.addresses import mailbox_address
from mailsift.operators.components import connected_components
from mailsift.sources.workspace import Workspace

DAY_MICROS = 86_400_000_000


def mail_threads(headers: DataFrame) -> DataFrame:
    """``mail_id``, ``thread_id``, ``thread_mails`` and ``position`` of every mail.

    Mails are linked to the one they answer and so to its other answers, even if
    that one is not there. ``thread_id`` is the least mail_id of the thread, and
    ``position`` counts from 1 by sent_at, then mail_id. A thread may be as large
    as the mailbox: it is numbered piece by piece, each piece in a task of its own.
    """
    work = Workspace(headers.sparkSession, "mail-threads")
    mails = headers.select("mail_id", "sent_at", "reply_to").dropDuplicates(["mail_id"])
    groups = connected_components(mails, "mail_id", "reply_to").withColumnRenamed("node", "mail_id")
    grouped = mails.join(groups, "mail_id", "left").select(
        "mail_id", "sent_at", F.coalesce("component", "mail_id").alias("component"))
    pieces = work.save(grouped.repartitionByRange("component", "sent_at", "mail_id")
                       .withColumn("piece", F.spark_partition_id()), "pieces")

    whole = Window.partitionBy("component")
    before = whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (pieces.groupBy("component", "piece").agg(F.count("*").alias("n"), F.min("mail_id").alias("least"))
             .select("component", "piece", F.min("least").over(whole).alias("thread_id"),
                     F.sum("n").over(whole).alias("thread_mails"),
                     F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    within = F.row_number().over(Window.partitionBy("component", "piece").orderBy("sent_at", "mail_id"))
    return pieces.withColumn("within", within).join(sizes, ["component", "piece"]).select(
        "mail_id", "thread_id", "thread_mails", (F.col("earlier") + F.col("within")).alias("position"))


def reply_latency(headers: DataFrame) -> DataFrame:
    """Per ordered pair of addresses: mails, how many were answered, and after how many seconds.

    The answer to a mail is the earliest later mail in the opposite direction.
    It is looked up among the pair's mails of the same day, then among the first
    mails of its later days, so a busy pair is spread over its days.
    """
    sent = headers.dropDuplicates(["mail_id"]).select(
        F.unix_micros("sent_at").alias("t"), mailbox_address(F.col("from")).alias("a"),
        F.explode(F.array_distinct(F.transform("to", mailbox_address))).alias("b")).where("a <> b")
    low = F.least("a", "b")
    moments = (sent.groupBy(low.alias("low"), F.greatest("a", "b").alias("high"), (F.col("a") == low).alias("up"), "t")
               .agg(F.count("*").alias("n")).withColumn("day", F.floor(F.col("t") / DAY_MICROS)))

    # Newest first, all rows before a row's own time are later mails.
    up, down = F.when(F.col("up"), F.col("t")), F.when(~F.col("up"), F.col("t"))
    later = Window.partitionBy("low", "high", "day").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("low", "high").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy("low", "high", "day").agg(F.min(up).alias("first_up"), F.min(down).alias("first_down"))
            .select("low", "high", "day", F.min("first_up").over(later_days).alias("next_up"),
                    F.min("first_down").over(later_days).alias("next_down")))
    answer = F.when(F.col("up"), F.coalesce("down_today", "next_down")).otherwise(F.coalesce("up_today", "next_up"))
    timed = (moments.withColumn("up_today", F.min(up).over(later)).withColumn("down_today", F.min(down).over(later))
             .join(days, ["low", "high", "day"])
             .select(F.when(F.col("up"), F.col("low")).otherwise(F.col("high")).alias("from_address"),
                     F.when(F.col("up"), F.col("high")).otherwise(F.col("low")).alias("to_address"),
                     "n", ((answer - F.col("t")) / 1_000_000).alias("latency")))
    replied = F.coalesce(F.sum(F.when(F.col("latency").isNotNull(), F.col("n"))), F.lit(0))
    return timed.groupBy("from_address", "to_address").agg(
        F.sum("n").alias("mails"), replied.alias("replied"),
        (F.sum(F.col("latency") * F.col("n")) / F.nullif(replied, F.lit(0))).alias("latency_mean"),
        F.min("latency").alias("latency_min"), F.max("latency").alias("latency_max"))


def open_conversations(headers: DataFrame, team: str) -> DataFrame:
    """Threads in which somebody outside the team wrote last: who, how many mails wait for an answer, and since when.

    Addresses that end in ``team`` are the team's. Mails without a usable sender
    hold threads together but are otherwise left out. What waits are the outside
    mails after the team's last one, or all if the team never wrote.
    """
    work = Workspace(headers.sparkSession, "open-conversations")
    senders = headers.dropDuplicates(["mail_id"]).select("mail_id", "sent_at", mailbox_address(F.col("from")).alias("address"))
    mails = work.save(mail_threads(headers).select("thread_id", "mail_id", "position").join(
        senders.where("address IS NOT NULL"), "mail_id"), "mails")
    ours = F.col("address").endswith(team)
    ends = mails.groupBy("thread_id").agg(
        F.coalesce(F.max(F.when(ours, F.col("position"))), F.lit(0)).alias("answered"), F.max("position").alias("last"))
    waiting = work.save(ends.where("last > answered").select("thread_id", "answered"), "waiting")
    return mails.join(waiting, "thread_id").where("position > answered").groupBy("thread_id").agg(
        F.max_by("address", "position").alias("from_address"), F.min_by("sent_at", "position").alias("waiting_since"),
        F.count("*").alias("waiting_mails"))
