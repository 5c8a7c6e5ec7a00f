"""Full-text search: a word index of mails, and ranking by BM25 relevance.

The index has two tables: ``postings`` (term, mail_id, n, length), sorted by term
so that a search reads only the parts that hold its words, and ``lengths``
(mail_id, length) of all indexed mails.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.session import ship_by_value
from mailsift.sources import store
from mailsift.sources.workspace import Workspace

ship_by_value(__name__)

TERM_PATTERN = r"\p{L}+|\p{N}+"
TERMS_A_PART = 2_000_000
SATURATION, LENGTH_WEIGHT = 1.2, 0.75      # k1 and b of BM25


def terms(text: Column) -> Column:
    """Lower-cased runs of letters and of digits, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


@F.pandas_udf(T.MapType(T.StringType(), T.LongType()))
def count_terms(mails: pd.Series) -> pd.Series:
    """How often each term occurs in a mail. A mail is one row, so its terms need not be brought together."""
    return pd.Series([dict(Counter(found)) for found in mails], dtype="object")


def write_index(mails: DataFrame, folder: str, terms_a_part: int = TERMS_A_PART) -> None:
    """Index ``message`` of ``mails`` (one row per mail_id) as the new version under ``folder``.

    Null bodies are not indexed; an empty body is a mail without words. The index
    is sorted in parts of about ``terms_a_part`` terms, however large the store is.
    """
    spark = mails.sparkSession
    work = Workspace(spark, "word-index")
    found = terms(F.col("message"))
    split = work.save(mails.where(F.col("message").isNotNull()).select(
        "mail_id", F.size(found).alias("length"), count_terms(found).alias("counts")), "counts")
    store.publish_version(spark, split.select("mail_id", "length"), f"{folder}/lengths", None)
    parts = 1 + (split.agg(F.sum(F.size("counts"))).first()[0] or 0) // terms_a_part
    postings = split.select("mail_id", "length", F.explode("counts").alias("term", "n")).select("term", "mail_id", "length", "n")
    store.publish_version(spark, postings.repartitionByRange(parts, "term", "mail_id").sortWithinPartitions("term", "mail_id"),
                          f"{folder}/postings", None)
    work.drop("counts")


def search(spark, folder: str, queries: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most relevant mails for each query: ``query``, ``position``, ``mail_id`` and ``score``.

    Mails without any word of the query are never found. Equal scores rank by mail_id.
    """
    postings, lengths = (spark.read.parquet(store.read_version(spark, f"{folder}/{t}")) for t in ("postings", "lengths"))
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string").select(
        "query", F.explode(F.array_distinct(terms(F.col("query")))).alias("term"))
    words = sorted({r.term for r in asked.collect()})
    found = postings.where(F.col("term").isin(words))
    held = found.groupBy("term").agg(F.count("*").alias("mails"))
    total = lengths.agg(F.count("*").alias("all_mails"), F.avg("length").alias("mean_length")).first()

    rarity = F.log(1 + (total.all_mails - F.col("mails") + 0.5) / (F.col("mails") + 0.5))
    relative = F.col("length") / F.lit(total.mean_length or 1.0)
    weight = (SATURATION + 1) * F.col("n") / (
        F.col("n") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative))
    # The asked words and their counts have at most one row per word of the queries.
    scores = (found.join(F.broadcast(held), "term").join(F.broadcast(asked), "term")
              .groupBy("query", "mail_id").agg(F.round(F.sum(rarity * weight), 6).alias("score")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "mail_id")
    return scores.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "query", "position", "mail_id", "score")
