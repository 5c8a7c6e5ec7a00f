"""A week's mail in a few sentences that stand for it without repeating one another.

Sentences are picked one by one by the mean weight of their words (SumBasic, Nenkova
and Vanderwende, 2005). A word starts with its share of the week's words, and is
squared whenever a picked sentence holds it. So after the first scores, which take
one join, a score differs only by the words of the few picked sentences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.text import is_kept, sentences, stop_array, tokenize
from mailsift.operators.store_reports import utc_week
from mailsift.sources.workspace import Workspace

SENTENCE = ["week", "mail_id", "sent_id"]


def _scored_sentences(parsed: DataFrame, stop_words: list[str], least_words: int, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Sentences with the sum of their words' first weights; and these weights by week and word."""
    split = parsed.select(utc_week(F.col("ingest_ts")).alias("week"), "mail_id", F.posexplode(sentences(F.col("message"))).alias("sent_id", "sentence"))
    kept = F.filter(tokenize(F.lower(F.col("sentence"))), lambda t: is_kept(t, stop_array(stop_words)))
    split = work.save(split.withColumn("words", kept).where(F.size("words") > 0), "sentences")
    counts = split.select("week", F.explode("words").alias("word")).groupBy("week", "word").agg(F.count("*").alias("n"))
    weights = work.save(counts.withColumn("weight", F.col("n") / F.sum("n").over(Window.partitionBy("week"))).drop("n"), "weights")
    long_enough = split.where(F.size("words") >= least_words)
    sums = (long_enough.select(*SENTENCE, F.explode("words").alias("word")).join(weights, ["week", "word"])
            .groupBy(*SENTENCE).agg(F.sum("weight").alias("weight")))
    return work.save(long_enough.join(sums, SENTENCE), "scored"), weights


def weekly_overview(parsed: DataFrame, stop_words: list[str], picks: int = 5, least_words: int = 5) -> DataFrame:
    """``week``, ``position``, ``mail_id``, ``sentence`` and ``score`` of up to ``picks`` sentences a week.

    ``parsed`` has one row per mail. Sentences of fewer than ``least_words`` kept
    tokens take no part, and no text is picked twice in a week.
    """
    work = Workspace(parsed.sparkSession, "weekly-overview")
    scored, weights = _scored_sentences(parsed, stop_words, least_words, work)
    picked = None
    for position in range(1, picks + 1):
        open_ = scored.withColumn("less", F.lit(0.0))
        if picked is not None:
            # A word in m picked sentences has been squared m times.
            squared = (picked.select("week", F.explode(F.array_distinct("words")).alias("word")).groupBy("week", "word")
                       .agg(F.count("*").alias("m")).join(weights, ["week", "word"])
                       .select("week", "word", (F.col("weight") - F.pow("weight", F.pow(F.lit(2.0), "m"))).alias("loss")))
            lost = squared.groupBy("week").agg(F.map_from_entries(F.collect_list(F.struct("word", "loss"))).alias("losses"))
            texts = picked.groupBy("week").agg(F.collect_list("sentence").alias("texts"))
            changes = work.save(lost.join(texts, "week"), f"changes-{position}")
            less = F.aggregate("words", F.lit(0.0), lambda total, w: total + F.coalesce(F.try_element_at("losses", w), F.lit(0.0)))
            open_ = scored.join(changes, "week").where(~F.array_contains("texts", F.col("sentence"))).withColumn("less", less)
        score = F.round((F.col("weight") - F.col("less")) / F.size("words"), 12)
        best = open_.groupBy("week").agg(F.min(F.struct((-score).alias("rank"), "mail_id", "sent_id", "sentence", "words")).alias("best"))
        best = work.save(best.select("week", F.lit(position).alias("position"), "best.*"), f"pick-{position}")
        picked = best if picked is None else picked.union(best)
    return picked.select("week", "position", "mail_id", "sentence", (-F.col("rank")).alias("score"))
