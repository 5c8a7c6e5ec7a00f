"""Human ratings: majority labels, rater agreement and lexicon suggestions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import kept_flags, sentence_tokens, sentences


def _majority_of(counts: Column) -> Column:
    """Most frequent label of an array<struct<n, label>>, null on a tie."""
    ranked = F.sort_array(counts, asc=False)
    top = F.get(ranked, 0)
    second = F.get(ranked, 1)
    return F.when(second.isNull() | (second["n"] < top["n"]), top["label"])


def majority_label(ratings: DataFrame, label_col: str, name: str = "label") -> DataFrame:
    """(mail_id, label): the most frequent non-null ``label_col`` per mail, null
    on a tie. Counting is one aggregation per (mail, label); the per-mail list
    then holds at most one entry per distinct label value."""
    counts = (ratings.where(F.col(label_col).isNotNull())
              .groupBy("mail_id", F.col(label_col).alias("label"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (counts.groupBy("mail_id")
            .agg(_majority_of(F.collect_list(F.struct("n", "label"))).alias(name)))


def rater_agreement(ratings: DataFrame) -> DataFrame:
    rated = ratings.where(F.col("polarity_label").isNotNull())
    per_mail = rated.groupBy("mail_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.countDistinct("rater").alias("raters"),
        F.countDistinct("polarity_label").alias("labels"))
    majority = majority_label(rated, "polarity_label", "majority_label")
    return (per_mail.where(F.col("ratings") >= 2).join(majority, "mail_id", "left")
            .select("mail_id", "ratings", "raters", "labels",
                    F.col("majority_label").cast("int").alias("majority_label")))


def stored_sentiment_vs_labels(labels: DataFrame, first_parsed: DataFrame) -> DataFrame:
    """labels: (mail_id, label); first_parsed: the parsed first copy per mail."""
    scored = first_parsed.where(F.col("polarity").isNotNull()).select(
        "mail_id", F.signum("polarity").cast("int").alias("predicted"))
    return (labels.where(F.col("label").isNotNull()).join(scored, "mail_id")
            .groupBy("predicted", F.col("label").cast("int").alias("label"))
            .agg(F.count(F.lit(1)).alias("mails")))


def lexicon_induction(labels: DataFrame, first_parsed: DataFrame, stop_words: list[str],
                      lexicon_words: list[str], min_mails: int = 20) -> DataFrame:
    """Mean label of the labeled mails containing each kept word."""
    labeled = (labels.where(F.col("label").isNotNull())
               .join(first_parsed.select("mail_id", "message"), "mail_id"))
    toks = sentence_tokens(sentences(F.col("message")))
    with_arrays = labeled.select("mail_id", "label", toks.alias("toks"))
    kept = with_arrays.select("mail_id", "label", F.flatten(F.transform(
        F.arrays_zip(F.col("toks").alias("t"), kept_flags(F.col("toks"), stop_words).alias("k")),
        lambda z: F.filter(F.arrays_zip(z["t"].alias("t"), z["k"].alias("k")), lambda x: x["k"])))
        .alias("kw"))
    words = kept.select("mail_id", "label", F.explode(F.array_distinct(
        F.transform("kw", lambda x: x["t"]))).alias("word"))
    lex = F.array(*[F.lit(w) for w in sorted(set(lexicon_words))]).cast("array<string>")
    return (words.groupBy("word").agg(F.count(F.lit(1)).alias("mails"),
                                      F.avg("label").alias("mean_label"))
            .where(F.col("mails") >= min_mails)
            .withColumn("in_lexicon", F.array_contains(lex, F.col("word"))))
