"""Enrichment, store maintenance, streams and classifiers: properties and reruns."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F
from mailsift.plans import  labels


def test_language_classifier_quality(spark, sf001):
    labels.language_classifier(spark, sf001).count()
    q = labels.held_out_report(spark, sf001, "language").first()
    assert q.mails > 0 and q.accuracy >= 0.9


def test_polarity_classifier_beats_majority(spark, sf001):
    preds = labels.polarity_classifier(spark, sf001)
    assert preds.where(~F.col("predicted").isin(-1, 0, 1)).count() == 0
    q = labels.held_out_report(spark, sf001, "polarity").first()
    assert q.accuracy > q.majority_share
    again = labels.polarity_classifier(spark, sf001)
    assert preds.select("mail_id", "predicted").exceptAll(again.select("mail_id", "predicted")).count() == 0


def test_subjectivity_classifier_beats_majority(spark, sf001):
    labels.subjectivity_classifier(spark, sf001).count()
    q = labels.held_out_report(spark, sf001, "subjectivity").first()
    assert q.accuracy > q.majority_share
