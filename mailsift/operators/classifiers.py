"""Classifiers learned from human ratings (Spark ML).

Features come only from a mail's body:

* hashed term frequencies of its tokens, IDF-weighted;
* its tone: the polarity that a regression over the words of stored mails, learned from their stored scores, expects of it;
* if a lexicon is at hand, its lexicon polarity and subjectivity, and how many of its tokens are in the lexicon.

A logistic regression is trained on rated mails with a label, except the
held-out mails (mail_id modulo 5 equal to 0), and applied to every mail.
Training, scoring and evaluation are distributed Spark ML stages; the model is
saved so later runs can score without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.sentiment import with_sentiment
from mailsift.functions.text import stop_array, tokenize
from mailsift.functions.wordlists import Lexicon

HASH_FEATURES = 1 << 14
MAX_ITER = 50
REG_PARAM = 0.01
TONE_REG_PARAM = 0.001


def is_held_out(mail_id) -> F.Column:
    return (mail_id % 5) == 0


def _count_in(tokens: str, words: F.Column) -> F.Column:
    return F.size(F.filter(tokens, lambda t: F.array_contains(words, t)))


def with_tokens(mails: DataFrame) -> DataFrame:
    return mails.withColumn("tokens", tokenize(F.lower(F.col("message"))))


def lexicon_features(mails: DataFrame, lexicon: Lexicon) -> DataFrame:
    """mails: (mail_id, message, tokens). Adds the columns NUMERIC_FEATURES."""
    n = F.greatest(F.size("tokens"), F.lit(1))
    pos = stop_array(sorted(w for w, (p, _) in lexicon.words.items() if p > 0))
    neg = stop_array(sorted(w for w, (p, _) in lexicon.words.items() if p < 0))
    nots = lexicon.negator_array()
    toks = mails
    for name, arr in [("positive_rate", pos), ("negative_rate", neg), ("negator_rate", nots)]:
        toks = toks.withColumn(name, _count_in("tokens", arr) / n)
    scored = with_sentiment(toks, "message", lexicon, "lex_polarity", "lex_subjectivity")
    return scored.withColumn("lex_strength", F.abs("lex_polarity"))


def with_tone(mails: DataFrame, model_path: str) -> DataFrame:
    """mails: (mail_id, tokens, polarity). Adds ``tone``, learned from the stored polarity of mails that are not held out."""
    model = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=HASH_FEATURES),
        Normalizer(inputCol="counts", outputCol="shares", p=1.0),
        LinearRegression(featuresCol="shares", labelCol="polarity", predictionCol="tone", regParam=TONE_REG_PARAM, solver="l-bfgs")
    ]).fit(mails.where(~is_held_out(F.col("mail_id")) & F.col("polarity").isNotNull()))
    model.write().overwrite().save(model_path)
    return model.transform(mails).drop("counts", "shares")


NUMERIC_FEATURES = ["positive_rate", "negative_rate", "negator_rate", "lex_polarity",
                    "lex_subjectivity", "lex_strength"]


def build_pipeline(numeric: list[str], label_col: str, family: str, use_terms: bool) -> Pipeline:
    stages = []
    inputs = list(numeric)
    if use_terms:
        stages += [HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
                   IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2)]
        inputs = ["tfidf"] + inputs
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol=label_col, family=family,
                                     maxIter=MAX_ITER, regParam=REG_PARAM, elasticNetParam=0.0,
                                     standardization=True))
    return Pipeline(stages=stages)


def train_and_predict(features: DataFrame, labels: DataFrame, classes: list, model_path: str,
                      numeric: list[str], use_terms: bool = False):
    """features: per-mail features; labels: (mail_id, label) with label in ``classes``.

    Returns (model, predictions) where predictions has mail_id, predicted
    (a value of ``classes``) and the class probabilities."""
    index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    labeled = (features.join(labels.where(F.col("label").isNotNull()), "mail_id")
               .withColumn("label_index", F.element_at(index, F.col("label"))))
    train = labeled.where(~is_held_out(F.col("mail_id"))).persist()
    family = "binomial" if len(classes) == 2 else "multinomial"
    model = build_pipeline(numeric, "label_index", family, use_terms).fit(train)
    train.unpersist()
    model.write().overwrite().save(model_path)
    scored = model.transform(features)
    back = F.array(*[F.lit(c) for c in classes])
    probs = vector_to_array("probability")
    predictions = scored.select(
        "mail_id", F.element_at(back, F.col("prediction").cast("int") + 1).alias("predicted"),
        probs.alias("probs"))
    return model, predictions


def held_out_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: held-out mails with a label, accuracy, and the share of their
    most frequent label (the baseline a useful model must beat)."""
    held = (labels.where(F.col("label").isNotNull() & is_held_out(F.col("mail_id")))
            .join(predictions, "mail_id"))
    per_label = held.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("predicted") == F.col("label")).cast("long")).alias("hits"))
    return per_label.agg(F.sum("n").alias("mails"),
                         (F.sum("hits") / F.sum("n")).alias("accuracy"),
                         (F.max("n") / F.sum("n")).alias("majority_share"))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
