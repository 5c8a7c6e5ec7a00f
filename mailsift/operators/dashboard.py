"""Dashboard panels over the document store.

The panels select rows by *ingest* time (an inclusive range, absolute or
relative to ``now``), keep only the newest ``n`` documents (by ingest_ts then
mail_id, both descending) *before* any other transformation, then parse the
JSON documents and shape them:

* sentiment by sender: mean scores per raw ``from`` string plus the summary of
  the sender's oldest used document ("last" in the panel's newest-first frame);
* sentiment time series: one point per used document at its sent time, rows
  without a readable sent time dropped *after* the cut;
* summary feed: the used documents with recipient, sender, body, sent day and
  scores, newest sent day first, optionally narrowed by ad hoc filters applied
  *before* the cut;
* legends: population variance of the per-sender means, last-minus-first
  sender mean in the panel's order, and the mean of the plotted points.

The newest-n cut is ``orderBy(...).limit(n)``, which Spark plans as a
distributed top-k (TakeOrderedAndProject): each partition keeps its own n
best rows and only those reach the final merge. The range filter is pushed
into the Parquet scan; on a store partitioned by ``ingest_date`` it also
prunes partitions. JSON is parsed only for the <= n rows that survive. With ``typed=True`` the
panels read the typed store instead (see ``summary_record_parse``): no JSON at
all, only the needed columns, and day partitions outside the range skipped.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsift.functions.dates import sent_day, sent_ts
from mailsift.functions.records import SUMMARY_FIELDS, parse_summary_docs

DEFAULT_N = 500


def time_range_filter(docs: DataFrame, start, end, ts_col: str = "ingest_ts") -> DataFrame:
    """Keep ``start <= ts <= end`` (both inclusive). On a store partitioned by
    ``ingest_date`` the same bounds are applied to the partition column so
    whole partitions are skipped."""
    out = docs
    if start is not None:
        out = out.where(F.col(ts_col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        out = out.where(F.col(ts_col) <= F.lit(end).cast("timestamp"))
    if "ingest_date" in docs.columns and ts_col == "ingest_ts":
        if start is not None:
            out = out.where(F.col("ingest_date") >= F.to_date(F.lit(start).cast("timestamp")))
        if end is not None:
            out = out.where(F.col("ingest_date") <= F.to_date(F.lit(end).cast("timestamp")))
    return out


def relative_range(now: dt.datetime, hours: float) -> tuple[dt.datetime, dt.datetime]:
    """``(now - hours, now)``, e.g. the dashboards' "last 6 hours"."""
    return now - dt.timedelta(hours=hours), now


def latest_ingest(docs: DataFrame) -> dt.datetime | None:
    """Greatest ingest_ts of the store: one scalar aggregate."""
    return docs.agg(F.max("ingest_ts").alias("m")).first()["m"]


def latest_n(docs: DataFrame, n: int | None = DEFAULT_N) -> DataFrame:
    """The newest ``n`` documents by ingest_ts then mail_id; ``None`` keeps all."""
    if n is None:
        return docs
    return docs.orderBy(F.col("ingest_ts").desc(), F.col("mail_id").desc()).limit(n)


_OPS = {
    "=": lambda c, v: c == F.lit(v),
    "!=": lambda c, v: c.isNull() | (c != F.lit(v)),
    "<": lambda c, v: c < F.lit(v),
    ">": lambda c, v: c > F.lit(v),
    "=~": lambda c, v: c.rlike(v),
    "!~": lambda c, v: c.isNull() | ~c.rlike(v),
}


def adhoc_predicate(filters: Iterable[tuple[str, str, object]]) -> Column:
    """AND of ``(field, op, value)`` filters. Ops: ``=``, ``!=``, ``<``, ``>``,
    ``=~`` (regex match anywhere), ``!~`` (regex non-match). A null field fails
    an equality, comparison or match and passes a non-equality or non-match."""
    pred = F.lit(True)
    for field, op, value in filters:
        if op not in _OPS:
            raise ValueError(f"unknown ad hoc filter operator {op!r}")
        pred = pred & F.coalesce(_OPS[op](F.col(field), value), F.lit(False))
    return pred


def used_rows(docs: DataFrame, start, end, n: int | None = DEFAULT_N,
              filters: Iterable[tuple[str, str, object]] = (),
              derived: dict | None = None, typed: bool = False) -> DataFrame:
    """Range filter, optional ad hoc filters, newest-n cut, then JSON parse.

    Without ad hoc filters the cut runs on the raw documents, so only n
    documents are parsed. Ad hoc filters address parsed fields, so with
    filters the documents in range are parsed first and filtered before the
    cut, as the store would do."""
    filters = list(filters)
    if typed:
        # The typed store (already parsed, partitioned by ingest_date): the
        # range prunes day partitions and only the needed columns are read.
        in_range = time_range_filter(docs, start, end)
        fields = {c: F.col(c) for c in SUMMARY_FIELDS}
        extra = [fn(fields).alias(name) for name, fn in (derived or {}).items()]
        rows = in_range.select("mail_id", "ingest_ts", *SUMMARY_FIELDS, *extra)
        if filters:
            rows = rows.where(adhoc_predicate(filters))
        return latest_n(rows, n)
    in_range = time_range_filter(docs.select("mail_id", "ingest_ts", "message",
                                             *[c for c in ["ingest_date"] if c in docs.columns]),
                                 start, end)
    if not filters:
        return parse_summary_docs(latest_n(in_range, n), derived=derived)
    parsed = parse_summary_docs(in_range, derived=derived).where(adhoc_predicate(filters))
    return latest_n(parsed, n)


def _sender_groups(used: DataFrame, newest: bool = False) -> DataFrame:
    order_key = F.struct("ingest_ts", "mail_id")
    pick = F.max_by if newest else F.min_by
    return used.groupBy("from").agg(
        F.avg("polarity").alias("polarity_mean"),
        F.avg("subjectivity").alias("subjectivity_mean"),
        pick("summary", F.when(F.col("summary").isNotNull(), order_key)).alias("summary_last"),
        F.max(order_key).alias("newest"),
        F.count(F.lit(1)).alias("mails"),
    )


def sentiment_by_sender(docs: DataFrame, start, end, n: int | None = DEFAULT_N,
                        typed: bool = False, newest: bool = False) -> DataFrame:
    """from, polarity_mean, subjectivity_mean, summary_last over the used rows.

    ``summary_last`` is, as in the panel's newest-first frame, the summary of
    the sender's oldest used row; ``newest=True`` takes the newest instead."""
    return _sender_groups(used_rows(docs, start, end, n, typed=typed), newest).select(
        "from", "polarity_mean", "subjectivity_mean", "summary_last")


def sender_variance(by_sender: DataFrame) -> DataFrame:
    """Population variance of the per-sender means (one row)."""
    return by_sender.agg(F.var_pop("polarity_mean").alias("polarity_var"),
                         F.var_pop("subjectivity_mean").alias("subjectivity_var"))


def sender_trend_diff(docs: DataFrame, start, end, n: int | None = DEFAULT_N,
                      typed: bool = False) -> DataFrame:
    """Last minus first sender mean, senders ordered newest-first by their
    newest used row; groups with a null mean are skipped (one row)."""
    groups = _sender_groups(used_rows(docs, start, end, n, typed=typed))

    def diff(mean: str) -> Column:
        key = F.when(F.col(mean).isNotNull(), F.col("newest"))
        return F.min_by(mean, key) - F.max_by(mean, key)

    return groups.agg(diff("polarity_mean").alias("polarity_diff"),
                      diff("subjectivity_mean").alias("subjectivity_diff"))


def sentiment_timeseries(docs: DataFrame, start, end, n: int | None = DEFAULT_N,
                         typed: bool = False) -> DataFrame:
    """time_sent (instant), polarity, subjectivity per used row with a sent time,
    in time order."""
    used = used_rows(docs, start, end, n, derived={"sent_ts": lambda f: sent_ts(f["time_sent"])},
                     typed=typed)
    return (used.select(F.col("sent_ts").alias("time_sent"), "polarity", "subjectivity")
            .where(F.col("time_sent").isNotNull())
            .orderBy("time_sent"))


def series_mean(series: DataFrame) -> DataFrame:
    return series.agg(F.avg("polarity").alias("polarity_mean"),
                      F.avg("subjectivity").alias("subjectivity_mean"))


FEED_COLUMNS = ["summary", "to", "from", "message", "time_sent", "polarity", "subjectivity"]


def summary_feed(docs: DataFrame, start, end, n: int = DEFAULT_N,
                 filters: Iterable[tuple[str, str, object]] = (), typed: bool = False) -> DataFrame:
    """position + the feed's seven columns, newest sent day first.

    ``position`` numbers the rows by sent day descending (nulls last), then
    recipient, then ingest_ts and mail_id descending. The numbering window
    has no partition key, which is safe only because the feed is capped at
    ``n`` rows, so ``n`` is required."""
    if n is None or n < 1:
        raise ValueError("the summary feed needs a row cap n >= 1")
    used = used_rows(docs, start, end, n, filters,
                     derived={"sent_day": lambda f: sent_day(f["time_sent"])}, typed=typed)
    shaped = used.select("ingest_ts", "mail_id", "summary", "to", "from", "message",
                         F.col("sent_day").alias("time_sent"), "polarity", "subjectivity")
    order = Window.orderBy(F.col("time_sent").desc_nulls_last(), F.col("to").asc_nulls_last(),
                           F.col("ingest_ts").desc(), F.col("mail_id").desc())
    return (shaped.withColumn("position", F.row_number().over(order))
            .select("position", *FEED_COLUMNS)
            .orderBy("position"))
