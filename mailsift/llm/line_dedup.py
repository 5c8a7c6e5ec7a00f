"""Removing lines that many documents share.

Every line long enough to matter is known by a 128-bit hash of its text without
surrounding space and letter case. Counting documents per hash is an aggregation
that starts in each task, so a line found in a third of all documents is mostly
counted before the shuffle; the join that finds the lines to drop can be split
within one hash. What is dropped comes back as a compressed bitmap: runs of
dropped lines per document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import Workspace
from .native_text import lower_ascii

SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    return lower_ascii(F.btrim(line, F.lit(SPACE)))


def shared_lines(documents: DataFrame, key: str = "doc_id", text: str = "text",
                 least_chars: int = 40, least_documents: int = 5) -> DataFrame:
    """``doc`` and ``dropped``: sorted runs (first line from 0, number of lines) to drop from a document.

    A line of at least ``least_chars`` code points that ``least_documents`` keys
    have stays only in the largest of these keys. Documents that keep all lines,
    and those with a null key or text, have no row. Rows with the same key count
    as one document.
    """
    work = Workspace(documents.sparkSession, "line-dedup")
    lines = (documents.where(F.col(key).isNotNull())
             .select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line", "content"))
             .where(F.char_length("content") >= least_chars)
             .select("doc", "line", line_key(F.col("content")).alias("content"))
             .where(F.char_length("content") >= least_chars)
             .select("doc", "line", F.xxhash64("content").alias("h1"), F.xxhash64(F.lit(1), "content").alias("h2")))
    lines = work.save(lines, "lines")
    common = (lines.groupBy("h1", "h2", "doc").agg(F.lit(1).alias("one"))
              .groupBy("h1", "h2").agg(F.count("*").alias("documents"), F.max("doc").alias("keeper"))
              .where(F.col("documents") >= least_documents).drop("documents"))
    common = work.save(common, "common")        # a join with a saved table can be split within one hash
    drops = lines.join(common, ["h1", "h2"]).where(F.col("doc") < F.col("keeper")).select("doc", "line").distinct()
    in_order = Window.partitionBy("doc").orderBy("line")
    runs = (drops.repartition("doc").withColumn("run", F.col("line") - F.row_number().over(in_order))
            .groupBy("doc", "run").agg(F.min("line").alias("first"), F.count("*").cast("int").alias("lines")))
    return runs.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("first", "lines"))).alias("dropped"))


def drop_shared_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", counts: bool = True,
                      **limits) -> DataFrame:
    """``documents`` with shared lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    Without ``counts`` these two are left out; with them, columns of their names
    must not exist. All other columns may have any name. A null text has one empty
    line and stays null.
    """
    runs = shared_lines(documents, key, text, **limits).hint("shuffle_hash")
    body = F.col("row")[text]
    lines = F.split(body, "\n")
    dropped = F.aggregate("dropped", F.lit(0), lambda n, run: n + run["lines"])
    kept = F.filter(lines, lambda _, i: ~F.exists("dropped", lambda run: i.between(
        run["first"], run["first"] + run["lines"] - 1)))
    joined = documents.select(F.struct("*").alias("row"), F.col(key).alias("doc")).join(runs, "doc", "left")
    left = F.when(F.col("dropped").isNull(), body).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *(F.col("row")[c].alias(c) if c != text else left.alias(text) for c in documents.columns),
        *((F.coalesce(F.size(lines), F.lit(1)).cast("long").alias("n_lines"),
           F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped")) if counts else ()))
