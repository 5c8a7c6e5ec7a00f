"""Quality rules under weak supervision.

Each rule looks at one statistic of a text and votes good (1), bad (-1) or
abstains (0). Nobody has to trust every rule: expectation-maximisation over the
votes of all documents estimates how well each rule tells good from bad, and a
document is kept if the votes, weighted by that, make it probably good. Only the
counts of distinct vote patterns (at most 3 to the number of rules) reach the
driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_by_value
from ..sources.workspace import Workspace
from .text_map import per_text

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_capitals long, n_marks long, n_distinct long")
SPACE = b" \t\n\x0b\x0c\r"


def statistics(text: str | None, window: int = 5) -> tuple[int, ...]:
    """Counts of one whole text, in the order of ``FIELDS``; all 0 for null or empty."""
    data = (text or "").encode()
    words = data.split()
    count = lambda chars: len(data) - len(data.translate(None, chars))
    seen, repeated = set(), 0
    for line in data.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line.strip():
            seen.add(line)
    return (len(words), len(text or "") - count(SPACE), count(b"#*$%&|<>"), repeated,
            repeated_words(words, window), count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), count(b"!?"), len(set(words)))


def repeated_words(words: list[bytes], window: int) -> int:
    """Words inside a run of ``window`` words that the text has more than once."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(first := set(runs)) == len(runs):
        return 0
    first.clear()
    twice = {r for r in runs if r in first or first.add(r)}
    total = end = 0
    for at, run in enumerate(runs):
        if run in twice:
            total += at + window - max(at, end)
            end = at + window
    return total


def votes() -> dict[str, Column]:
    """The rules: name and vote, from the statistics of ``FIELDS``.

    The first ones each know one fault and otherwise abstain; the last two vote
    good when they see nothing odd.
    """
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    symbols, capitals, marks = F.col("n_symbols") / words, F.col("n_capitals") / chars, F.col("n_marks") / words
    repeats, same, length = F.col("n_repeat_words") / words, 1 - F.col("n_distinct") / words, chars / words
    bad, good = (lambda when: F.when(when, -1).otherwise(0)), (lambda when: F.when(when, 1).otherwise(0))
    return {
        "symbols": bad(symbols > 0.1), "capitals": bad(capitals > 0.3), "marks": bad(marks > 0.2),
        "repeats": bad(repeats > 0.2), "few_words": bad((same > 0.9) | (words < 5)),
        "word_length": bad(~length.between(2, 14)),
        "plain_characters": good((symbols <= 0.05) & (capitals <= 0.15) & (marks <= 0.1)),
        "fresh_words": good((repeats <= 0.1) & (same <= 0.8) & length.between(3, 11)),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Share of good documents, and how often each rule gives each vote for good and for bad ones.

    Expectation-maximisation (Dawid and Skene, 1979), which begins by doubting
    every document with a bad vote. The rates have the shape (good or bad, rule,
    vote + 1). Without documents all rates are equal.
    """
    good, rates = 0.8, np.full((2, patterns.shape[1], 3), 1 / 3)
    if not len(patterns):
        return good, rates
    p = np.where((patterns < 0).any(1), 0.2, 0.95)
    for _ in range(rounds):
        good = min(0.99, max(0.01, float(counts @ p / counts.sum())))
        for own, weight in enumerate((counts * p, counts * (1 - p))):
            cast = np.stack([weight @ (patterns == v) for v in (-1, 0, 1)], 1) + 1
            rates[own] = cast / cast.sum(1, keepdims=True)
        p = posterior(patterns, good, rates)
    return good, rates


def weights(rates: np.ndarray) -> np.ndarray:
    """What each vote of each rule adds to the log odds of a good document; never the opposite of what it says."""
    made = np.log(rates[0] / rates[1])
    return np.stack([np.minimum(made[:, 0], 0), made[:, 1], np.maximum(made[:, 2], 0)], 1)


def posterior(patterns: np.ndarray, good: float, rates: np.ndarray) -> np.ndarray:
    """Probability that a document with these votes is good."""
    odds = math.log(good / (1 - good)) + weights(rates)[np.arange(patterns.shape[1]), patterns.astype(int) + 1].sum(1)
    return 1 / (1 + np.exp(-odds))


def judge(documents: DataFrame, key: str = "doc_id", text: str = "text",
          keep_from: float = 0.5) -> DataFrame:
    """``key``, the statistics of ``FIELDS``, ``p_good`` and ``kept`` (``p_good >= keep_from``).

    One row for each row of ``documents``; null texts count as empty. The
    weights come from the votes of all rows.
    """
    work = Workspace(documents.sparkSession, "quality-rules")
    found, rules = work.save(per_text(documents, statistics, FIELDS, key, text), "statistics"), votes()
    seen = found.select(*(v.alias(n) for n, v in rules.items())).groupBy(*rules).count().collect()
    seen.sort()
    good, rates = estimate(np.array([r[:-1] for r in seen], float).reshape(-1, len(rules)),
                           np.array([r[-1] for r in seen], float))
    odds = F.lit(math.log(good / (1 - good)))
    for vote, (down, none, up) in zip(rules.values(), weights(rates).tolist()):
        odds = odds + F.when(vote > 0, up).when(vote < 0, down).otherwise(none)
    return found.withColumn("p_good", 1 / (1 + F.exp(-odds))).withColumn("kept", F.col("p_good") >= keep_from)


ship_by_value(__name__)
