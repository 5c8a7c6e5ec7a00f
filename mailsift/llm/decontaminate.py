"""Finding benchmark passages in documents.

Each benchmark item is cut into windows of consecutive words. A document that
contains a window contains its rarest word too, so only that word is joined: word
counts over all documents order the words of a window by rarity, and the first
one is the whole necessary prefix for exact containment. A hit gives the place
where the window would have to stand; it must fit into the document there, and
all its words must be equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Workspace
from .native_text import lower_ascii

#: Characters that separate words.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Windows joined in one pass over the documents; as a broadcast table they take some tens of MB.
WINDOWS_PER_PASS = 100_000


def split_words(text: Column) -> Column:
    """Words in their own letter case; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAK), "")


def item_windows(items: DataFrame, size: int, item: str, text: str) -> DataFrame:
    """Distinct windows: ``item``, ``passage`` (words joined by a space) and ``words``."""
    words = items.select(F.col(item).alias("item"), split_words(lower_ascii(F.col(text))).alias("all")).where(
        F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    windows = words.select("item", "all", F.explode(starts).alias("start")).select(
        "item", F.slice("all", F.col("start"), size).alias("words")).distinct()
    return windows.withColumn("passage", F.array_join("words", " "))


def find_passages(documents: DataFrame, items: DataFrame, size: int = 10, key: str = "doc_id",
                  text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc``, ``n_hit`` and ``items``: words of a document inside benchmark windows, and whose windows.

    A window is ``size`` consecutive words of an item, or the whole item if it has
    fewer. Only documents with a hit have a row. Null texts have no words; a null
    item id counts for ``n_hit`` but is not listed. Rows with the same key are
    taken together.
    """
    work = Workspace(documents.sparkSession, "decontaminate")
    windows = work.save(item_windows(items, size, item, item_text), "windows")
    words = documents.select(F.col(key).alias("doc"), split_words(F.col(text)).alias("all"))
    spelled = documents.select(F.explode(split_words(F.col(text))).alias("word")).select(F.lower("word").alias("word"))
    passes = max(1, -(-windows.count() // WINDOWS_PER_PASS))
    found = []
    for number in range(passes):
        own = windows.where(F.pmod(F.xxhash64("passage"), F.lit(passes)) == number)
        places = own.select("passage", F.posexplode("words").alias("offset", "word")).withColumn("word", F.lower("word"))
        counts = spelled.join(F.broadcast(places.select("word").distinct()), "word").groupBy("word").count()
        rarest = places.join(counts, "word", "left").groupBy("passage").agg(
            F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")).alias("rare"))
        prefix = work.save(rarest.where("rare.count > 0").select(
            F.col("rare.word").alias("word"), F.col("rare.offset").alias("offset"), "passage",
            F.size(F.split("passage", " ")).alias("length")), f"prefix-{number}")
        start = F.col("at") - F.col("offset")
        found.append(
            words.select("doc", "all", F.posexplode("all").alias("at", "spelling"))
            .withColumn("word", F.lower("spelling")).join(F.broadcast(prefix), "word")
            .where((start >= 0) & (start + F.col("length") <= F.size("all")))
            .where(lower_ascii(F.array_join(F.slice("all", start + 1, F.col("length")), " ")) == F.col("passage"))
            .select("doc", start.alias("start"), "length", "passage"))
    hits = work.save(reduce(DataFrame.union, found), "hits")
    inside = hits.groupBy("doc").agg(F.collect_set(F.struct("start", "length")).alias("spans")).select("doc", F.size(
        F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    ).cast("long").alias("n_hit"))
    owners = (hits.select("doc", "passage").distinct().join(windows.select("passage", "item"), "passage")
              .groupBy("doc").agg(F.collect_set("item").alias("items")))
    return inside.join(owners, "doc")
