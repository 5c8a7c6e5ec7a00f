"""Grouping spelling variants: words one edit apart, found through an index of variable-length grams.

A word's grams are its beginnings and endings. The dictionary holds every gram
that more than ``list_limit`` words share; a word is indexed by the shortest
beginning and the shortest ending that are rarer, so no list of the index is
longer than that, however many words there are.

An edit affects the beginning if it falls inside it, and the ending likewise.
Where it can affect only one of the two, a near word is on the other's list.
Where both could be affected, which happens in short or crowded words, the
letters on both sides of the edit must agree at once: these words are listed by
what is left of them without the letter in question. Such a list only holds
words that differ by one letter in one place, so it is short as well. All
pairs of a list are then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Workspace
from .native_text import lower_ascii

WORD = "[A-Za-zÀ-ÿ]+"
#: Lengths of grams: each up to 16, so that lists are only as specific as needed, then doubling.
GRAM_LENGTHS = [*range(3, 17), *(2 ** k for k in range(5, 31))]


def count_words(documents: DataFrame, text: str = "text", least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters with A-Z in lower case, and how often they occur.

    Shorter and rarer words are left out. Null and empty texts have no words.
    """
    found = documents.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), 0)).alias("word"))
    return (found.groupBy("word").agg(F.count("*").alias("n"))
            .groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.sum("n").alias("n"))
            .where((F.char_length("word") >= least_chars) & (F.col("n") >= least_count)))


def _ends(words: DataFrame) -> DataFrame:
    """Every gram of every word: ``last`` tells endings from beginnings."""
    lengths = F.filter(F.lit(GRAM_LENGTHS), lambda k: k <= F.char_length("word"))
    sized = words.select("word", "n", F.explode(lengths).alias("length"))
    return sized.select("word", "n", "length", F.explode(F.array(
        F.struct(F.lit(False).alias("last"), F.substring("word", F.lit(1), F.col("length")).alias("gram")),
        F.struct(F.lit(True).alias("last"), F.substring("word", -F.col("length"), F.col("length")).alias("gram"))
    )).alias("end")).select("word", "n", "length", "end.*")


def gram_dictionary(words: DataFrame, list_limit: int) -> DataFrame:
    """``last`` and ``gram`` of the grams that more than ``list_limit`` words share."""
    return _ends(words).groupBy("last", "gram").agg(F.count("*").alias("words")).where(
        F.col("words") > list_limit).drop("words")


def _longer(shared: str) -> Column:
    """Length of the gram that follows the longest one in the dictionary; beyond the word if there is none."""
    nxt = F.array_min(F.filter(F.lit(GRAM_LENGTHS), lambda k: k > F.coalesce(F.col(shared), F.lit(0))))
    return F.when(nxt <= F.char_length("word"), nxt).otherwise(F.char_length("word") + 1)


def word_lists(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``word``, ``n`` and ``listed``, one row for each list of the index that holds the word."""
    common = dictionary.withColumn("common", F.lit(True))
    deepest = lambda last: F.max(F.when(F.col("common") & (F.col("last") == last), F.col("length")))
    cut = (_ends(words).join(common, ["last", "gram"], "left").groupBy("word", "n")
           .agg(deepest(False).alias("first"), deepest(True).alias("last"))
           .select("word", "n", F.char_length("word").alias("size"), _longer("first").alias("first"), _longer("last").alias("last")))
    size, first, last = F.col("size"), F.col("first"), F.col("last")
    # Letters, from 0, whose edit affects both grams.
    low, high = F.greatest(size - last, F.lit(0)), F.least(first, size) - 1
    without = F.transform(F.sequence(low, high), lambda at: F.concat(
        F.lit("="), F.substring("word", F.lit(1), at), F.substring("word", at + 2, size)))
    lists = F.concat(
        F.when(first <= size, F.array(F.concat(F.lit("<"), F.substring("word", F.lit(1), first)))).otherwise(F.array()),
        F.when(last <= size, F.array(F.concat(F.lit(">"), F.substring("word", -last, last)))).otherwise(F.array()),
        F.when(low <= high, F.array_append(without, F.concat(F.lit("="), F.col("word")))).otherwise(F.array()))
    return cut.select("word", "n", F.explode(F.array_distinct(lists)).alias("listed"))


def near_words(words: DataFrame, work: Workspace, list_limit: int = 24) -> DataFrame:
    """``word``, ``n``, ``other`` and ``other_n``: all pairs one edit apart, in both directions."""
    dictionary = work.save(gram_dictionary(words, list_limit), "dictionary")
    lists = work.save(word_lists(words, dictionary), "lists")
    other = lists.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "listed")
    pairs = lists.join(other, "listed").where(
        (F.col("word") < F.col("other")) & (F.abs(F.char_length("word") - F.char_length("other")) <= 1)
        & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n").distinct()
    pairs = work.save(pairs, "pairs")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _follow(links: DataFrame, work: Workspace) -> DataFrame:
    """``word`` and ``root``, the end of the chain of ``form`` links that starts at the word.

    Every round doubles the length of the jumps. Counts at least double along a
    chain, so that a few rounds always reach its end.
    """
    ahead, rounds = work.save(links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots-0"), 0
    while not ahead.where("moved").isEmpty():
        rounds += 1
        after = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = work.save(ahead.join(after, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"roots-{rounds}")
        work.drop(f"roots-{rounds - 1}")
    return ahead.drop("moved")


def group_variants(documents: DataFrame, text: str = "text", least_chars: int = 5, least_count: int = 3,
                   ratio: int = 2) -> DataFrame:
    """One row per word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    A word's near words (``n_near`` of them) differ from it by one inserted,
    deleted or replaced letter. The most frequent one, or the first in code-point
    order among equals, is its ``form`` if it occurs ``ratio`` times as often; else
    the form is null. ``root`` is where following forms ends. Without any words
    the result is empty; repeated rows count as often as they occur.
    """
    work = Workspace(documents.sparkSession, "spelling-variants")
    words = work.save(count_words(documents, text, least_chars, least_count), "words")
    best = near_words(words, work).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    taken = -F.col("best.rank") >= ratio * F.col("n")
    formed = work.save(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(taken, F.col("best.other")).alias("form"),
        F.when(taken, -F.col("best.rank")).alias("form_n")), "forms")
    roots = _follow(formed.where("form IS NOT NULL"), work)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
