"""Mixing sources to target weights by Pareto order sampling.

Every source has a share of the mix by its weight, up to a number of repeats.
Within a source, a document's expected number of copies depends on its
preference; longer documents are preferred less, so that a few of them do not
stand for a whole source. Whole copies are certain. The fraction that is left is
a document's chance of one more copy: documents are ranked by their random odds
divided by the odds of that chance, and taken in this order as long as they fit
into what the source still lacks. The sample so has a fixed size in words.

All tables but those of documents have one row per source or per source and
length class. A source's documents are ranked piece by piece, so that the size of
a source does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"
#: How often to go on after a document that did not fit. What is missing then is less than most documents.
PASSES = 5


def share_out(rows: DataFrame, total: Column, weight: Column, limit: Column, *group: str) -> DataFrame:
    """``rows`` with ``share``: ``total`` dealt out by ``weight``, but no row gets more than its ``limit``.

    What a row cannot take goes to the others by weight. ``total`` must not exceed
    the sum of limits. ``group`` names the columns within which to share.
    """
    scarce_first = Window.partitionBy(*group).orderBy(limit / weight, F.desc("order"))
    before = F.coalesce(F.sum(limit).over(scarce_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    onward = F.sum(weight).over(scarce_first.rowsBetween(0, Window.unboundedFollowing))
    # If all rows up to one are full, the rest is shared at this rate; the true rate is the greatest of these.
    return (rows.withColumn("rate", (total - before) / onward)
            .withColumn("rate", F.max("rate").over(Window.partitionBy(*group)))
            .withColumn("share", F.least(limit, weight * F.col("rate"))).drop("rate"))


def source_targets(sizes: DataFrame, weights: list[int], most: int) -> DataFrame:
    """``number``, ``source``, ``source_size`` and ``target`` in words of every source.

    Sources take ``weights`` in turn, in code-point order with null last. Targets
    add up to all words there are.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("order", F.row_number().over(in_order))
    weight = F.get(F.lit(weights), ((F.col("order") - 1) % len(weights)).cast("int")).cast("double")
    shared = share_out(sources.withColumn("weight", weight), F.sum("source_size").over(Window.partitionBy()).cast("double"),
                       F.col("weight"), F.col("source_size") * F.lit(float(most)))
    return shared.select(F.col("order").alias("number"), "source", "source_size", F.col("share").alias("target"))


def _ranked(sizes: DataFrame, sources: DataFrame, most: int, work: Workspace) -> DataFrame:
    """Every document with its certain ``copies`` and its ``rank`` for one more; null if it has no chance of one."""
    known = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "key", "size", "number", "source_size", "target", "draw", F.floor(F.log2(F.col("size") + 1)).cast("int").alias("order"))
    known = work.save(known, "known")
    classes = known.groupBy("number", "order").agg(F.sum("size").cast("double").alias("words"), F.first("target").alias("target"))
    preference = F.pow(F.lit(2.0), -F.col("order") / 4)
    expected = share_out(classes.where("words > 0"), F.col("target"), preference * F.col("words"), F.col("words") * most, "number")
    # Rounding must not turn a whole copy into a very likely one.
    expected = work.save(expected.select("number", "order", F.round(F.col("share") / F.col("words"), 9).alias("expected")), "expected")
    chance = F.col("expected") - F.floor("expected")
    odds = lambda p: p / (1 - p)
    return work.save(known.join(expected, ["number", "order"], "left").select(
        "key", "size", "number", "source_size", "target", F.coalesce(F.floor("expected"), F.lit(0)).alias("copies"),
        F.when(chance > 0, odds(F.col("draw")) / odds(chance)).alias("rank")), "ranked")


def _fill(ranked: DataFrame, work: Workspace) -> DataFrame:
    """``number`` and ``steps``: from which rank to which documents up to what size are taken, for every source."""
    pieces = work.save(ranked.where("rank IS NOT NULL").select("number", "rank", "size").repartitionByRange("number", "rank")
                       .withColumn("piece", F.spark_partition_id()), "pieces")
    state = work.save(ranked.groupBy("number").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("room"))
                      .select("number", "room", F.lit(-1.0).alias("after")), "room-0")
    steps = []
    for k in range(1, PASSES + 1):
        fitting = pieces.join(state, "number").where((F.col("rank") > F.col("after")) & (F.col("size") <= F.col("room")))
        up_to = Window.partitionBy("number").orderBy("piece")
        sums = fitting.groupBy("number", "piece").agg(F.sum("size").alias("words"), F.first("room").alias("room")).withColumn(
            "before", F.sum("words").over(up_to) - F.col("words"))
        # The first piece that does not fit as a whole is gone through document by document.
        border = work.save(sums.where(F.col("before") + F.col("words") > F.col("room")).groupBy("number").agg(
            F.min_by(F.struct("piece", "before"), "piece").alias("b")).select("number", "b.*"), f"border-{k}")
        so_far = F.sum("size").over(Window.partitionBy("number").orderBy("rank"))
        inside = fitting.join(border, ["number", "piece"]).select("number", "rank", "room", (F.col("before") + so_far).alias("words"))
        stop = inside.where("words > room").groupBy("number").agg(F.min("rank").alias("stop"))
        reached = state.join(stop, "number", "left").select("number", "room", "after", F.coalesce("stop", F.lit(float("inf"))).alias("stop"))
        reached = work.save(reached, f"reached-{k}")
        taken = fitting.select("number", "rank", "size").join(reached, "number").where("rank < stop").groupBy("number").agg(
            F.sum("size").alias("taken"))
        state = work.save(reached.join(taken, "number", "left").select(
            "number", (F.col("room") - F.coalesce("taken", F.lit(0))).alias("room"), F.col("stop").alias("after")), f"room-{k}")
        steps.append(reached)
    every = steps[0]
    for more in steps[1:]:
        every = every.union(more)
    return every.groupBy("number").agg(F.collect_list(F.struct("after", "stop", "room")).alias("steps"))


def mix_sources(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: list[int] = [5, 2, 1], most: int = 3) -> DataFrame:
    """``key``, ``size``, ``source_size``, ``target`` and ``taken`` for every row, all in words.

    ``taken`` is ``size`` times the number of copies in the mix, at most ``most``
    of them. Documents are taken as a whole. The draw depends on key and text
    alone, so reruns agree, and rows that repeat both are taken alike. Null and
    empty texts have size 0; null is a source like any other.
    """
    work = Workspace(documents.sparkSession, "source-mix")
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), text), 12) + 0.5) / float(2 ** 52)
    sizes = work.save(documents.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), draw.alias("draw")), "sizes")
    sources = work.save(source_targets(sizes, weights, most), "sources")
    ranked = _ranked(sizes, sources, most, work)
    steps = work.save(_fill(ranked, work), "steps")
    chosen = F.exists("steps", lambda s: (F.col("rank") > s["after"]) & (F.col("rank") < s["stop"]) & (F.col("size") <= s["room"]))
    return ranked.join(steps, "number", "left").select(
        F.col("key").alias(key), "size", "source_size", "target",
        (F.col("size") * (F.col("copies") + F.coalesce(chosen, F.lit(False)).cast("long"))).alias("taken"))
