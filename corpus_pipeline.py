"""From raw documents to training tokens, in five stages.

Each stage takes the documents that its predecessor left and returns those it
keeps, with the columns of ``documents``; the last returns token ids. ``run``
writes every stage's result to the shared checkpoint folder before the next one
starts, so a lost executor costs at most the stage in progress.

Ids may be null or repeated. Where a stage looks at several documents at once, rows
count as different documents if their ids or their texts differ. Documents may have
any further columns; these stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import decontaminate, line_dedup, near_dedup, piece_tokenizer, quality_classifier
from mailsift.llm.queries import held_out, pieces_file
from mailsift.sources.tables import read_table
from mailsift.sources.workspace import Workspace


def with_new_column(docs: DataFrame, value: Column) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and its name, which no other column has."""
    name = "row"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, value), name


def by_content(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key that is never null, orders rows by id, and differs where ids or texts do."""
    return with_new_column(docs, F.struct("doc_id", F.xxhash64("text").alias("text")))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones among them, rejects."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    model = quality_classifier.train(docs, labels, metadata=("n_chars",))
    return docs.where(quality_classifier.score_of(model, "text", ("n_chars",)) >= quality_classifier.THRESHOLD)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out that many documents share; ``n_chars`` follows the text. Rows that repeat id and text stay alike."""
    keyed, key = by_content(docs)
    left = line_dedup.drop_shared_lines(keyed, key, counts=False).drop(key)
    return left.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the least id, or any one without an id if none has one.

    Ids may be null or repeated, so rows are told apart by a number of their own.
    """
    work = Workspace(spark, "one-of-each")
    numbered, number = with_new_column(docs, F.monotonically_increasing_id())
    rows = work.save(numbered, "rows")
    groups = near_dedup.near_duplicates(rows, key=number)
    copies = work.save(groups.select(F.col(number).alias("copy"), "component_id").where("copy <> component_id"), "copies")
    members = copies.union(copies.select("component_id", "component_id").distinct())
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "copy")
    kept = rows.select("doc_id", F.col(number).alias("copy")).join(members, "copy").groupBy("component_id").agg(
        F.min(order)["copy"].alias("copy"))
    dropped = members.select("copy").join(kept, "copy", "left_anti").select(F.col("copy").alias(number))
    return rows.join(dropped, number, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, whatever their id, and no others."""
    keyed, key = by_content(docs)
    found = decontaminate.find_passages(keyed, read_table(spark, tables_dir, "benchmark"), key=key)
    return keyed.join(found.select(F.col("doc").alias(key)), key, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document that is left."""
    return piece_tokenizer.tokenize(docs, piece_tokenizer.read_pieces(pieces_file()))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    work, docs = Workspace(spark, "corpus-pipeline"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, tables_dir), f"stage-{number}")
        if number:
            work.drop(f"stage-{number - 1}")
    return docs
