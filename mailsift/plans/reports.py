"""Dashboard panels and store-wide reports as jobs over the document store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.records import parse_summary_docs
from mailsift.functions.wordlists import stop_word_list
from mailsift.operators import (approx, conversations, dashboard, dedup, overview, privacy, search, sender_shifts,
                                store_reports)
from mailsift.operators.text_analytics import ensure_parallel
from mailsift.session import job_dir
from mailsift.sources.tables import read_table

UTC = dt.timezone.utc
# The dashboards' saved ingest range (inclusive) and row cap.
SAVED_RANGE = (dt.datetime(2022, 3, 20, 6, 36, 18, tzinfo=UTC),
               dt.datetime(2024, 12, 15, 23, 59, 14, tzinfo=UTC))
PANEL_ROWS = 500
FEED_HOURS = 6
# The filtered feed: a calendar year of ingest and two ad hoc filters.
FILTERED_FEED_RANGE = (dt.datetime(2024, 1, 1, tzinfo=UTC),
                       dt.datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=UTC))
# Addresses of the team end like this; people who asked for the mails that name them.
TEAM = "@corp.example"
REQUESTED = ["noemi@corp.example", "ilva.rossetti@corp.example"]
SEARCHES = ["fattura consegna", "printer problem", "contratto fornitore prezzo"]
FILTERED_FEED_FILTERS = [("to", "=", "help@corp.example"), ("message", "!~", "(?i)fattura|invoice")]


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "summary_docs")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_summary_docs(_docs(spark, tables_dir))


# Dashboard panels -----------------------------------------------------------

def sentiment_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.sentiment_by_sender(_docs(spark, tables_dir), *SAVED_RANGE, PANEL_ROWS)


def sender_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.sender_variance(sentiment_by_sender(spark, tables_dir))


def sender_trend_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.sender_trend_diff(_docs(spark, tables_dir), *SAVED_RANGE, PANEL_ROWS)


def sentiment_timeseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.sentiment_timeseries(_docs(spark, tables_dir), *SAVED_RANGE, PANEL_ROWS)


def series_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.series_mean(sentiment_timeseries(spark, tables_dir))


def summary_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _docs(spark, tables_dir)
    now = dashboard.latest_ingest(docs)
    start, end = dashboard.relative_range(now, FEED_HOURS) if now else (None, None)
    return dashboard.summary_feed(docs, start, end, PANEL_ROWS)


def summary_feed_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.summary_feed(_docs(spark, tables_dir), *FILTERED_FEED_RANGE, PANEL_ROWS,
                                  FILTERED_FEED_FILTERS)


# Store-wide reports ----------------------------------------------------------

def sentiment_by_sender_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.sentiment_by_sender_all(_parsed(spark, tables_dir))


def sentiment_by_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.sentiment_by_address(_parsed(spark, tables_dir))


def sentiment_by_recipient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.sentiment_by_recipient(_parsed(spark, tables_dir))


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.daily_sentiment(_parsed(spark, tables_dir))


def sender_newest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.sender_newest_summary(_parsed(spark, tables_dir))


def top_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _docs(spark, tables_dir)
    return store_reports.top_senders(parse_summary_docs(docs), docs.count())


def most_negative_mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _docs(spark, tables_dir).withColumn("document", F.col("message"))
    scored = parse_summary_docs(docs, keep=["mail_id", "ingest_ts", "document"]).where(
        F.col("polarity").isNotNull())
    # First scored copy per mail: least ingest_ts, then least document text.
    first = (scored.groupBy("mail_id")
             .agg(F.min(F.struct("ingest_ts", "document", "from", "polarity", "subjectivity",
                                 "summary")).alias("c"))
             .select("mail_id", "c.ingest_ts", "c.from", "c.polarity", "c.subjectivity",
                     "c.summary"))
    return store_reports.most_negative_mails(first)


def delivery_lag_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.delivery_lag_by_sender(_parsed(spark, tables_dir))


def late_mail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.late_mail_report(_parsed(spark, tables_dir))


def sent_time_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.sent_time_quality(_parsed(spark, tables_dir))


def sent_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.distinct_sent_times(_parsed(spark, tables_dir))


def recipient_sender_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.recipient_sender_pairs(_parsed(spark, tables_dir))


def weekly_sender_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.weekly_sender_sentiment(_parsed(spark, tables_dir))


def summary_regex_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.summary_regex_search(_parsed(spark, tables_dir))


def new_senders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.new_senders_by_month(_parsed(spark, tables_dir))


def recipient_daily_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.recipient_daily_digest(parse_summary_docs(dedup.first_copies(_docs(spark, tables_dir))))


def summary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    stops = stop_word_list(read_table(spark, tables_dir, "stop_words"))
    return store_reports.summary_coverage(parse_summary_docs(ensure_parallel(_docs(spark, tables_dir))), stops)


def mail_search(spark: SparkSession, tables_dir: str, queries: list[str] = SEARCHES) -> DataFrame:
    """Index the store's mails anew, then search them; ``search.search`` reuses the index."""
    index = job_dir(spark, "word_index", tables_dir)
    search.write_index(parse_summary_docs(dedup.first_copies(_docs(spark, tables_dir))), index)
    return search.search(spark, index, queries)


def store_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.store_duplicate_report(_docs(spark, tables_dir))


# Conversations -------------------------------------------------------------------

def mail_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversations.mail_threads(read_table(spark, tables_dir, "mail_headers"))


def sender_reply_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversations.reply_latency(read_table(spark, tables_dir, "mail_headers"))


# Approximate statistics --------------------------------------------------------

def distinct_senders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_senders_approx(_parsed(spark, tables_dir))


def polarity_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.polarity_quantiles_approx(_parsed(spark, tables_dir))


def delivery_lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.delivery_lag_quantiles_approx(_parsed(spark, tables_dir))


def heavy_senders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_senders(_parsed(spark, tables_dir))


# What changes, what waits, what a week was about ---------------------------------------

def sender_sentiment_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sender_shifts.sentiment_shifts(parse_summary_docs(dedup.first_copies(_docs(spark, tables_dir))))


def open_conversations(spark: SparkSession, tables_dir: str, team: str = TEAM) -> DataFrame:
    return conversations.open_conversations(read_table(spark, tables_dir, "mail_headers"), team)


def weekly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    stops = stop_word_list(read_table(spark, tables_dir, "stop_words"))
    return overview.weekly_overview(parse_summary_docs(dedup.first_copies(_docs(spark, tables_dir))), stops)


def privacy_requests(spark: SparkSession, tables_dir: str, addresses: list[str] = REQUESTED) -> DataFrame:
    """Export what names the requested addresses, and make the store without it; ``privacy`` says where both are."""
    return privacy.answer_requests(_docs(spark, tables_dir), addresses, job_dir(spark, "privacy", tables_dir))
