"""Suffix arrays over shards, against counting every string."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from mailsift.llm.repeated_passages import Shard, compare_or_take_apart, compare_pieces, repeated_passages

from . import brute


def pieces_of(rng, length, count=12):
    return sorted({bytes(rng.choice(b"ab") if rng.random() < 0.9 else 0 for _ in range(rng.randrange(length, 60)))
                   for _ in range(count)})


def expected(pieces, length, among):
    seen = Counter(p[i:i + length] for p in among for i in range(len(p) - length + 1))
    return [[seen[p[i:i + length]] > 1 for i in range(len(p) - length + 1)] for p in pieces]


@pytest.mark.parametrize("length", [3, 7, 20])
def test_one_shard(length):
    rng = random.Random(length)
    for _ in range(40):
        pieces = pieces_of(rng, length)
        assert [f.tolist() for f in Shard(pieces, length).flags()] == expected(pieces, length, pieces)


@pytest.mark.parametrize("length", [5, 12])
def test_merged_shards(length):
    rng = random.Random(length)
    for _ in range(40):
        pieces = pieces_of(rng, length)
        a, b = Shard(pieces[::2], length), Shard(pieces[1::2], length)
        a.merge(b)
        assert [f.tolist() for f in a.flags()] == expected(pieces[::2], length, pieces)
        assert [f.tolist() for f in b.flags()] == expected(pieces[1::2], length, pieces)


def test_an_anchor_larger_than_a_shard():
    rng, length = random.Random(4), 6
    pieces = pieces_of(rng, length, 30)
    rows = sorted([(7, p, i, 0) for i, p in enumerate(pieces)] + [(7, pieces[3], 99, 10)])
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["anchor", "piece", "row", "start"])
    found = {r: set() for r in range(100)}
    for made in compare_pieces(iter([batch.slice(0, 11), batch.slice(11)]), length, most=100):
        for row, first, last in zip(*(c.to_pylist() for c in made.columns)):
            found[row] |= set(range(first, last + 1))
    want = expected(pieces, length, [*pieces, pieces[3]])
    assert [found[i] for i in range(len(pieces))] == [{k for k, x in enumerate(w) if x} for w in want]
    assert found[99] == {10 + k for k, x in enumerate(want[3]) if x}


def test_odd_rows(spark):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = letters(300)
    docs = [(1, None), (2, ""), (3, shared), (4, shared), (5, letters(50) + shared + letters(90)), (6, letters(400)),
            (7, "x" * 1000), (8, letters(199)), (9, letters(70) + shared[20:190] + letters(70)), (10, "ab" * 99)]
    table = spark.createDataFrame([(*d, 0, "clash") for d in docs], "doc_id long, text string, row int, body string")
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept))
           for r in repeated_passages(table, length=100).collect()}
    assert got == brute.removed_bytes(docs, 100)
    assert repeated_passages(table.limit(0)).count() == 0


def test_a_phrase_of_many_documents(spark):
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    phrase, longer = letters(90), letters(130)
    docs = [(i, letters(80) + (longer if i % 3 else phrase) + letters(80)) for i in range(60)]
    docs += [(60, docs[0][1][40:] + letters(30)), (61, letters(20) + docs[1][1][:200]), (62, docs[3][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept))
           for r in repeated_passages(table, length=100, most=1000).collect()}
    assert got == brute.removed_bytes(docs, 100)


def test_text_around_a_crowded_anchor_is_not_gathered():
    taken = 0

    def batches():
        nonlocal taken
        for taken in range(1, 51):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                [7], [b"%04d the same phrase" % taken], [taken], [0], [True])], ["anchor", "piece", "row", "start", "crowded"])

    for n, made in enumerate(compare_or_take_apart(batches(), 19, 100), 1):
        assert taken == n and made.num_rows == 2 and set(made.column(0).to_pylist()) == {n}
    assert taken == 50
