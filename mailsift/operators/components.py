"""Connected components of a graph held as an edge table.

Alternating large-star and small-star steps (Kiveris et al., 2014) hang every
node below the least node of its component in a logarithmic number of rounds.
A step is a partially aggregated minimum per node and a join, so a node with a
large share of all edges is reduced in every task and split in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Workspace


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` of every node with an edge; the component is its least node.

    Edges count in both directions. Repeated edges, loops and edges with a null
    end add nothing; an empty edge table gives an empty result.
    """
    work = Workspace(edges.sparkSession, "components")
    u, v = F.col("u"), F.col("v")
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"),
                         (F.col(a) != F.col(b)).alias("link")).where("link").select("u", "v").distinct()
    links = work.save(links, "links-0")
    state, rounds = _state(links), 0
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where(v > u).select(v.alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where(v != F.col("m")).select(v.alias("u"), F.col("m").alias("v"))
        rounds += 1
        links = work.save(small.union(least.select("u", F.col("m").alias("v"))).distinct(), f"links-{rounds}")
        work.drop(f"links-{rounds - 1}")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(v.alias("node")).distinct()
    return links.select(u.alias("node"), v.alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the edge set: count and two sums of hashes."""
    digest = F.xxhash64("u", "v")
    return tuple(links.agg(F.count("*"), F.sum(digest % 1_000_003), F.sum(digest % 998_244_353)).first())
