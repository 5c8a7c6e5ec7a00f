"""Store-wide reports over parsed documents.

Every function takes the parsed store (``parse_summary_docs``: mail_id,
ingest_ts and the seven typed fields plus corrupt_record) and returns an
aggregate. All of them are hash aggregations with map-side partial
aggregation, so a hot sender (one sender may write a large share of all
mail) is pre-reduced in every task before the shuffle and never lands whole
in one task. Orderings that must be total use explicit keys, never the file
order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from mailsift.functions.addresses import mailbox_address
from mailsift.functions.dates import seconds_between, sent_day, sent_ts
from mailsift.functions.text import kept_words
from mailsift.session import ship_by_value

ship_by_value(__name__)

TEMPLATE_TIME = "%{[x-received][1]}"


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def utc_month(ts: Column) -> Column:
    return F.to_date(F.date_trunc("month", ts))


def utc_week(ts: Column) -> Column:
    """Monday starting the ISO week."""
    return F.to_date(F.date_trunc("week", ts))


def _score_means() -> list[Column]:
    return [F.avg("polarity").alias("polarity_mean"), F.avg("subjectivity").alias("subjectivity_mean")]


def oldest_summary(order: Column | None = None) -> Column:
    """Summary of the oldest row (ingest_ts, then mail_id) with a non-null summary."""
    key = order if order is not None else F.struct("ingest_ts", "mail_id")
    return F.min_by("summary", F.when(F.col("summary").isNotNull(), key))


def sentiment_by_sender_all(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("from").agg(F.count(F.lit(1)).alias("mails"), *_score_means(),
                                      oldest_summary().alias("summary_last"))


def sentiment_by_address(parsed: DataFrame) -> DataFrame:
    return (parsed.withColumn("address", mailbox_address(F.col("from")))
            .groupBy("address")
            .agg(F.count(F.lit(1)).alias("mails"), F.countDistinct("from").alias("spellings"),
                 *_score_means()))


def sentiment_by_recipient(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("to").agg(F.count(F.lit(1)).alias("mails"), *_score_means())


def daily_sentiment(parsed: DataFrame) -> DataFrame:
    return (parsed.groupBy(utc_day(F.col("ingest_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("mails"), F.count("polarity").alias("scored"),
                 *_score_means()))


def sender_newest_summary(parsed: DataFrame) -> DataFrame:
    """Newest non-empty summary per sender: greatest (ingest_ts, mail_id), then
    least summary. One min over a key with the numbers negated, so the
    aggregate stays partial-aggregatable."""
    key = F.struct((-F.unix_micros("ingest_ts")).alias("t"), (-F.col("mail_id")).alias("m"),
                   F.col("summary").alias("s"), F.col("mail_id"), F.col("ingest_ts"))
    return (parsed.where(F.col("summary").isNotNull() & (F.col("summary") != ""))
            .groupBy("from").agg(F.min(key).alias("k"))
            .select("from", F.col("k.mail_id").alias("mail_id"),
                    F.col("k.ingest_ts").alias("ingest_ts"), F.col("k.s").alias("summary")))


def ranked(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based position. The cut is a
    distributed top-k; the numbering then runs over at most k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_senders(parsed: DataFrame, total_rows: int, k: int = 20) -> DataFrame:
    counts = (parsed.where(F.col("from").isNotNull()).groupBy("from")
              .agg(F.count(F.lit(1)).alias("mails")))
    top = ranked(counts, [F.col("mails").desc(), F.col("from").asc()], k)
    return top.select("position", "from", "mails",
                      (F.col("mails") / F.lit(float(total_rows))).alias("share"))


def most_negative_mails(first_copies: DataFrame, k: int = 20) -> DataFrame:
    """``first_copies``: parsed first copy of each mail (see dedup)."""
    scored = first_copies.where(F.col("polarity").isNotNull())
    top = ranked(scored, [F.col("polarity").asc(), F.col("subjectivity").desc_nulls_last(),
                          F.col("mail_id").asc()], k)
    return top.select("position", "mail_id", "ingest_ts", "from", "polarity", "subjectivity",
                      "summary")


def with_lag(parsed: DataFrame) -> DataFrame:
    """Rows with a readable sent time, with sent_ts and lag (seconds, ingest - sent)."""
    return (parsed.withColumn("sent_ts", sent_ts(F.col("time_sent")))
            .where(F.col("sent_ts").isNotNull())
            .withColumn("lag", seconds_between(F.col("ingest_ts"), F.col("sent_ts"))))


def delivery_lag_by_sender(parsed: DataFrame) -> DataFrame:
    return with_lag(parsed).groupBy("from").agg(
        F.count(F.lit(1)).alias("mails"), F.avg("lag").alias("lag_mean"),
        F.min("lag").alias("lag_min"), F.max("lag").alias("lag_max"))


def late_mail_report(parsed: DataFrame, late_seconds: float = 86_400,
                     future_seconds: float = 300) -> DataFrame:
    """Rows stored more than ``late_seconds`` after sending, or stamped more
    than ``future_seconds`` in the future."""
    lagged = with_lag(parsed)
    micros = F.unix_micros("ingest_ts") - F.unix_micros("sent_ts")
    return (lagged.where((F.col("lag") > late_seconds) | (F.col("lag") < -future_seconds))
            .select("mail_id", "ingest_ts", "sent_ts", "from",
                    (micros / F.lit(1_000_000.0)).cast("long").alias("lag_seconds")))


def sent_time_quality(parsed: DataFrame) -> DataFrame:
    status = (F.when(F.col("corrupt_record").isNotNull(), "corrupt")
              .when(F.col("time_sent").isNull(), "missing")
              .when(F.col("time_sent") == TEMPLATE_TIME, "template")
              .when(sent_ts(F.col("time_sent")).isNotNull(), "parsed")
              .otherwise("unreadable"))
    return (parsed.groupBy(utc_month(F.col("ingest_ts")).alias("month"), status.alias("status"))
            .agg(F.count(F.lit(1)).alias("mails")))


def distinct_sent_times(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("time_sent").isNotNull()).select("time_sent").distinct()
            .select("time_sent", sent_ts(F.col("time_sent")).alias("sent_ts"),
                    sent_day(F.col("time_sent")).alias("sent_day")))


def recipient_sender_pairs(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("to", "from").agg(
        F.count(F.lit(1)).alias("mails"), F.avg("polarity").alias("polarity_mean"),
        F.min("ingest_ts").alias("first_ingest"), F.max("ingest_ts").alias("last_ingest"))


def weekly_sender_sentiment(parsed: DataFrame) -> DataFrame:
    """Per sender and ISO week: mails, mean polarity and the change from the
    sender's previous active week. The window runs over the weekly aggregate
    (at most one row per sender-week), not over mails."""
    weekly = (parsed.where(F.col("from").isNotNull())
              .groupBy("from", utc_week(F.col("ingest_ts")).alias("week"))
              .agg(F.count(F.lit(1)).alias("mails"), F.avg("polarity").alias("polarity_mean")))
    prev = F.lag("polarity_mean").over(Window.partitionBy("from").orderBy("week"))
    return weekly.withColumn("change", F.col("polarity_mean") - prev)


SEARCH_TERM_PATTERN = r"(?i)(?<![\p{L}\p{N}])(progetto|project)(?![\p{L}\p{N}])"


def summary_regex_search(parsed: DataFrame, pattern: str = SEARCH_TERM_PATTERN) -> DataFrame:
    return (parsed.where(F.col("summary").rlike(pattern))
            .select("mail_id", "ingest_ts", "from", "summary"))


def new_senders_by_month(parsed: DataFrame) -> DataFrame:
    """Per month with new senders: new and active senders. The store is read
    once; the window runs over one row per sender and month."""
    months = (parsed.where(F.col("from").isNotNull())
              .groupBy("from", utc_month(F.col("ingest_ts")).alias("month")).agg(F.lit(1).alias("one")))
    first = F.min("month").over(Window.partitionBy("from")) == F.col("month")
    return (months.select("month", first.alias("first")).groupBy("month")
            .agg(F.count_if("first").alias("new_senders"), F.count(F.lit(1)).alias("active_senders"))
            .where(F.col("new_senders") > 0))


ADDRESS_PATTERN = r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}.-]+"


def recipient_daily_digest(first_copies: DataFrame) -> DataFrame:
    """One message per recipient and UTC day with the summaries of the mails
    they got, oldest first. Mails without a summary or an address are left out."""
    recipients = F.transform(F.regexp_extract_all("to", F.lit(ADDRESS_PATTERN), 0), lambda a: F.lower(a))
    entry = F.concat(F.coalesce("from", F.lit("")), F.lit(": "), "summary")
    sent = first_copies.where(F.col("summary") != "").select(
        F.explode(F.array_distinct(recipients)).alias("recipient"), utc_day(F.col("ingest_ts")).alias("day"),
        F.struct("ingest_ts", "mail_id", entry.alias("entry")).alias("mail"))
    entries = F.transform(F.array_sort(F.collect_list("mail")), lambda m: m["entry"])
    return sent.groupBy("recipient", "day").agg(
        F.lit("SUMMARY").alias("subject"), F.count(F.lit(1)).alias("mails"),
        F.array_join(entries, "\n").alias("body"))


@F.pandas_udf(T.DoubleType())
def share_held(bodies: pd.Series, briefs: pd.Series) -> pd.Series:
    """Share of a body's words, repeats included, that its summary holds; null for a body without words."""
    shares = []
    for body, brief in zip(bodies, briefs):
        held = set(brief)
        shares.append(sum(word in held for word in body) / len(body) if len(body) else None)
    return pd.Series(shares, dtype="float64")


def summary_coverage(parsed: DataFrame, stop_words: list[str]) -> DataFrame:
    """Per sender and month: the mean share of a body's kept tokens that its
    summary holds too. Bodies without kept tokens do not count."""
    # As an expression over each word of a body, the summary would be parsed and split again for every word.
    body, brief = (kept_words(F.coalesce(c, F.lit("")), stop_words) for c in ("message", "summary"))
    return (parsed.select("from", utc_month(F.col("ingest_ts")).alias("month"), share_held(body, brief).alias("coverage"))
            .groupBy("from", "month")
            .agg(F.count("coverage").alias("mails"), F.avg("coverage").alias("coverage_mean"))
            .where(F.col("mails") > 0))
