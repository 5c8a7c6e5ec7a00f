"""Connected components and run-owned intermediate tables."""

from __future__ import annotations

import random

from mailsift.operators.components import connected_components
from mailsift.sources.workspace import Workspace


def brute(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(1000 + i, 1001 + i) for i in range(60)]          # a long chain
    edges += [(2000, 2001 + i) for i in range(200)]             # a hub
    edges += [(None, 3), (4, None), (5, 5), (1000, 1001)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == brute(edges)


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_workspace_drops_only_its_own_tables(spark):
    work = Workspace(spark, "test")
    kept, gone = work.save(spark.range(3).toDF("a b"), "kept"), work.save(spark.range(2), "gone")
    assert kept.count() == 3 and gone.count() == 2
    work.drop("gone")
    assert spark.read.parquet(f"{work.root}/kept").count() == 3
    try:
        work.drop("elsewhere")
    except KeyError:
        pass
    else:
        raise AssertionError("dropped a table it did not write")
