"""Spelling variants against a comparison of all words, over tables and over texts made up here."""

from __future__ import annotations

import os

import pytest

from mailsift.llm.spelling_variants import group_variants
from mailsift.sources.tables import read_table

from . import brute


def rows(df):
    return sorted(tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_words_of_the_tables(spark, tables_root, name):
    docs = read_table(spark, os.path.join(tables_root, name), "documents")
    want = brute.spelling_variants([r.text for r in docs.select("text").collect()])
    assert rows(group_variants(docs)) == want and any(r[1] for r in want)


def test_crowded_beginnings_and_endings(spark):
    """Over fifty words share all but a few letters, so that their grams alone cannot tell them apart."""
    letters = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöùúûüýþÿ"
    made = [f"wort{a}form" for a in letters] + [f"wort{a}{b}form" for a in letters[:9] for b in letters[:9]] + ["wortform"]
    made += [a + "ending" for a in letters] + ["begin" + a for a in letters] + ["ending", "begin"]
    text = " ".join(w for n, w in enumerate(made) for _ in range(3 + n % 7))
    assert rows(group_variants(spark.createDataFrame([(text,)], "text string"))) == brute.spelling_variants([text])


def test_chains_ties_and_odd_rows(spark):
    texts = ["color " * 3 + "colour " * 6 + "colours " * 12 + "coloursz " * 24, "Straße STRASSE strasse " * 3,
             "gramm " * 5 + "gramma " * 10 + "gramme " * 10, None, "", " ", "x" * 40_000 + " ", "repeated text " * 3, "repeated text " * 3]
    docs = spark.createDataFrame([(t, 1, "n") for t in texts], "text string, n long, word string")
    got = {r.word: r for r in group_variants(docs).collect()}
    assert sorted(tuple(r) for r in got.values()) == brute.spelling_variants(texts)
    assert got["color"].root == "coloursz" and got["gramm"].form == "gramma" and got["repeated"].n == 6


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "text string")).collect() == []
    assert group_variants(spark.createDataFrame([("to be or not",), (None,)], "text string")).collect() == []
