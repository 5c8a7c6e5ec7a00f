"""Jobs over the corpus tables: each takes (spark, folder of tables) and returns a result per row of its table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (decontaminate, line_dedup, lm_scoring, near_dedup, piece_tokenizer, quality_classifier, quality_rules,
               repeated_passages, secret_scan, source_mix, url_filter)

#: The site policy: whole top-level domains blocked or allowed, with exceptions by host and language folder.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def pieces_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(doc_id: Column) -> Column:
    """Every fifth document, by a checksum of its id, takes no part in training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def pseudo_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log likelihood of every document under a network trained on all of them."""
    documents = read_table(spark, tables_dir, "documents")
    return lm_scoring.score(documents, *lm_scoring.train(documents))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return piece_tokenizer.tokenize(read_table(spark, tables_dir, "documents"),
                                    piece_tokenizer.read_pieces(pieces_file()))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out fifth."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = quality_classifier.train(documents, labels.where(~held_out(F.col("doc_id"))), metadata=("n_chars",))
    return quality_classifier.score(documents, model, metadata=("n_chars",)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, two fixed limits, and the verdict of the weighted rules."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return quality_rules.judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "p_good")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by near-equal text; the least id of a group stays."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), size=3, similarity=85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand inside benchmark passages, and of which items."""
    documents, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    hits = decontaminate.find_passages(documents, items)
    listed = F.array_sort(F.coalesce(F.transform("items", lambda i: i.cast("string")), F.array().cast("array<string>")))
    return documents.select("doc_id", F.size(decontaminate.split_words(F.col("text"))).cast("long").alias("n_words")).join(
        hits, F.col("doc_id") == F.col("doc"), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document before and after passages that occur elsewhere go, and a digest of what is left."""
    found = repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))
    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", lengths.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document before and after shared lines go, and a digest of what is left."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the fixed patterns' finds, and all spans."""
    documents = read_table(spark, tables_dir, "documents")
    found = secret_scan.find_secrets(documents, secret_scan.train(documents))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["base"])), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that every document gives to a mix in which sources weigh 5, 2 and 1 in turn."""
    return source_mix.mix_sources(read_table(spark, tables_dir, "documents"))
