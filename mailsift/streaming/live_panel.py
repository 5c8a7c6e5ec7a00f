"""The dashboard's newest mails, kept up to date as documents reach the store.

A trigger joins its documents with those the panel already shows and keeps the
newest again. So the panel never looks back at the store, and what it holds between
triggers is its own rows: one small table for each trigger, of which readers take
the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailsift.operators.dashboard import DEFAULT_N, latest_n, time_range_filter
from mailsift.sources.store import path_exists
from mailsift.streaming import EVERY_30_SECONDS

COLUMNS = ["mail_id", "ingest_ts", "message"]


def _shown(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """Rows of the last trigger, or of the last one before number ``before``."""
    if not path_exists(spark, folder):
        return None
    triggers = spark.read.parquet(folder)
    if before is not None:
        triggers = triggers.where(F.col("trigger") < before)
    last = triggers.agg(F.max("trigger")).first()[0]
    return None if last is None else triggers.where(F.col("trigger") == last).select(*COLUMNS)


def keep_newest(docs: DataFrame, folder: str, checkpoint: str, n: int = DEFAULT_N, start=None, end=None,
                trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest ``n`` documents stored between ``start`` and ``end`` in ``folder``.

    A trigger that is repeated after a stop writes the same rows again.
    """
    def update(batch: DataFrame, number: int) -> None:
        shown = _shown(batch.sparkSession, folder, number)
        rows = time_range_filter(batch.select(*COLUMNS), start, end)
        newest = latest_n(rows.union(shown) if shown is not None else rows, n)
        (newest.withColumn("trigger", F.lit(number)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("trigger").parquet(folder))

    return (docs.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or EVERY_30_SECONDS)).start())


def panel_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the panel shows now, ready for the functions of ``operators.dashboard``."""
    shown = _shown(spark, folder)
    return shown if shown is not None else spark.createDataFrame([], "mail_id long, ingest_ts timestamp, message string")
