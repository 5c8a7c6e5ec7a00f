"""The tagger of secrets: decoding against all tag sequences, and made-up secrets that no pattern knows."""

from __future__ import annotations

import os
from itertools import product

import numpy as np
import pytest

from mailsift.llm import secret_scan
from mailsift.llm.secret_scan import BEGIN, INSIDE, OUT, Tagger
from mailsift.sources.tables import read_table


def worth(tagger, emit, tags):
    return sum(emit[i, t] + tagger.move[before, t] for i, (before, t) in enumerate(zip((OUT, *tags), tags)))


def random_tagger(rng):
    tagger = Tagger()
    tagger.move += rng.normal(size=(3, 3))
    return tagger


@pytest.mark.parametrize("seed", range(60))
def test_best_tags_of_all_sequences(seed):
    rng = np.random.default_rng(seed)
    tagger, n = random_tagger(rng), 1 + seed % 7
    emit = rng.normal(size=(n, 3)) * rng.choice([1, 4, 12])
    emit[:, OUT] += rng.choice([0, 3, 9], n)
    best = max(product((OUT, BEGIN, INSIDE), repeat=n), key=lambda tags: worth(tagger, emit, tags))
    assert tuple(tagger.tag(emit)) == best


def test_gradient_is_observed_less_expected():
    rng = np.random.default_rng(5)
    tagger, emit, tags = random_tagger(rng), rng.normal(size=(1, 4, 3)), np.array([[0, 1, 2, 0]])
    every = list(product(range(3), repeat=4))
    chance = np.exp([worth(tagger, emit[0], t) for t in every])
    chance /= chance.sum()
    counts = lambda t: (np.eye(3)[list(t)], sum(np.outer(np.eye(3)[a], np.eye(3)[b]) for a, b in zip((OUT, *t), t)))
    words, moves = tagger.gradient(emit, tags)
    for got, k in ((words[0], 0), (moves, 1)):
        want = counts(tags[0])[k] - sum(p * counts(t)[k] for p, t in zip(chance, every))
        assert np.allclose(got, want)


def test_secrets_without_a_known_form(spark, tables_root):
    documents = read_table(spark, os.path.join(tables_root, "sf0.01"), "documents")
    tagger = secret_scan.train(documents)
    # All keys below are made up for this test.
    planted = {"my password: hunter2 please keep it": "hunter2",
               "then the login is QwErTyUiOpAsDfGh and so on": "QwErTyUiOpAsDfGh",
               "api_key='kQwZmNbVx'": "kQwZmNbVx",
               "in the file x9fK2mQ8vL4pR7tZ1b was found": "x9fK2mQ8vL4pR7tZ1b"}
    plain = ["order number 2024-11-03-000123 was sent", "the secret garden is a token of love", "call +1 (372) 555-7739 or mail8",
             "", None, " ", "word " * 50_000]
    rows = [(None, t) for t in (*planted, *plain)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), tagger).collect()
    assert [[t[s.start:s.end] for s in r.secrets] for r, (_, t) in zip(found, rows)] == [[k] for k in planted.values()] + [[]] * len(plain)

    # Nearly everything that the tagger adds in ordinary texts would be a mistake.
    added = secret_scan.find_secrets(documents, tagger).selectExpr("explode(secrets) AS s").where("NOT s.base").count()
    assert added <= 2


def test_no_documents_and_other_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, secrets int, key int")
    tagger = secret_scan.train(empty)
    assert secret_scan.find_secrets(empty, tagger).count() == 0
    one = spark.createDataFrame([(1, "hello there", 5, 6)] * 2, empty.schema)
    assert [r.secrets for r in secret_scan.find_secrets(one, tagger).collect()] == [[], []]
