"""Jobs over human ratings: agreement, score quality, lexicon suggestions and classifiers."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.records import parse_summary_docs
from mailsift.functions.wordlists import Lexicon, norm_word, stop_word_list
from mailsift.operators import classifiers, dedup, labels
from mailsift.session import job_dir
from mailsift.sources.tables import read_table
from mailsift.sources.workspace import Workspace

log = logging.getLogger(__name__)


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_ratings")


def _first_parsed(spark: SparkSession, tables_dir: str, only: DataFrame | None = None) -> DataFrame:
    """Each mail's first stored copy, parsed; with ``only`` (a frame with
    mail_id), just those mails. The store is narrowed by a semi join before
    the copies are compared, so only the wanted documents are shuffled."""
    docs = read_table(spark, tables_dir, "summary_docs")
    if only is not None:
        docs = docs.join(only.select("mail_id").distinct(), "mail_id", "left_semi")
    return parse_summary_docs(dedup.first_copies(docs))


def rater_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.rater_agreement(_ratings(spark, tables_dir))


def stored_sentiment_vs_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    majority = labels.majority_label(_ratings(spark, tables_dir), "polarity_label")
    labeled = majority.where(F.col("label").isNotNull())
    return labels.stored_sentiment_vs_labels(labeled, _first_parsed(spark, tables_dir, labeled))


def lexicon_induction(spark: SparkSession, tables_dir: str) -> DataFrame:
    majority = labels.majority_label(_ratings(spark, tables_dir), "polarity_label")
    stops = stop_word_list(read_table(spark, tables_dir, "stop_words"))
    lex_words = [r.w for r in read_table(spark, tables_dir, "sentiment_lexicon")
                 .select(norm_word(F.col("word")).alias("w")).where(F.col("w").isNotNull()).distinct().collect()]
    labeled = majority.where(F.col("label").isNotNull())
    return labels.lexicon_induction(labeled, _first_parsed(spark, tables_dir, labeled), stops,
                                    lex_words)


def _classify(spark: SparkSession, tables_dir: str, label_col: str, classes: list, name: str, inputs: Callable,
              numeric: list[str] = [], use_terms: bool = False, campaign: bool = False):
    """Predictions for every mail. ``inputs`` adds the columns ``numeric`` to (mail_id, message, polarity, tokens)."""
    mails = _first_parsed(spark, tables_dir).where(F.col("message").isNotNull()).select("mail_id", "message", "polarity")
    work, out = Workspace(spark, f"{name}-classifier"), job_dir(spark, f"{name}_model", tables_dir)
    # Training and scoring read only the features, not the bodies they come from.
    features = work.save(inputs(classifiers.with_tokens(mails), out).select(
        "mail_id", *numeric, *(["tokens"] if use_terms else [])), "features")
    ratings = _ratings(spark, tables_dir)
    if campaign:
        ratings = ratings.unionByName(read_table(spark, tables_dir, "campaign_ratings"))
    majority = labels.majority_label(ratings, label_col)
    _, predictions = classifiers.train_and_predict(features, majority, classes, f"{out}/model",
                                                   numeric, use_terms)
    quality = classifiers.held_out_accuracy(predictions, majority).first()
    log.info("%s held-out: %s", name, quality.asDict() if quality else None)
    spark.createDataFrame([quality.asDict()] if quality else [], "mails long, accuracy double, majority_share double") \
        .write.mode("overwrite").parquet(f"{out}/held_out")
    return predictions


def polarity_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = _classify(spark, tables_dir, "polarity_label", [-1, 0, 1], "polarity",
                      lambda mails, out: classifiers.with_tone(mails, f"{out}/tone"), ["tone"])
    return preds.select("mail_id", F.col("predicted").cast("int").alias("predicted"),
                        F.array_max("probs").alias("confidence"))


def subjectivity_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    lexicon = Lexicon.from_table(read_table(spark, tables_dir, "sentiment_lexicon"))
    preds = _classify(spark, tables_dir, "subjective", [False, True], "subjectivity",
                      lambda mails, _: classifiers.lexicon_features(mails, lexicon), classifiers.NUMERIC_FEATURES, campaign=True)
    return preds.select("mail_id", F.col("predicted").cast("boolean").alias("subjective"),
                        F.col("probs")[1].alias("probability"))


def language_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = _classify(spark, tables_dir, "lang", ["en", "it"], "language", lambda mails, _: mails, use_terms=True)
    return preds.select("mail_id", F.col("predicted").alias("lang"))


def held_out_report(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Held-out accuracy saved by the last training run of classifier ``name``."""
    return spark.read.parquet(f"{job_dir(spark, f'{name}_model', tables_dir)}/held_out")
