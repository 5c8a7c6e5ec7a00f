"""Small fixed word lists (stop words, sentiment lexicon) as plan literals.

Word lists are fixed lookup tables of about a hundred rows that do not grow with
the mail volume, so they are read whole: aggregated on Spark, brought to the
driver once, and embedded in expressions as literal arrays and maps, so every
executor gets them with the task and no join or broadcast is needed per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def norm_word(c):
    """Words are matched trimmed and lower-cased."""
    return F.lower(F.trim(c))


def stop_word_list(stop_words: DataFrame, lang: str | None = None) -> list[str]:
    """Distinct stop words, trimmed and lower-cased, optionally of one language."""
    df = stop_words
    if lang is not None:
        df = df.where(F.col("lang") == lang)
    words = df.select(norm_word(F.col("word")).alias("w")).where(F.col("w").isNotNull()).distinct()
    return sorted(r.w for r in words.collect())


def stop_words_by_lang(stop_words: DataFrame) -> dict[str, list[str]]:
    rows = (stop_words.select(F.col("lang"), norm_word(F.col("word")).alias("w"))
            .where(F.col("w").isNotNull() & F.col("lang").isNotNull()).distinct().collect())
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r.lang, []).append(r.w)
    return {k: sorted(v) for k, v in sorted(out.items())}


class Lexicon:
    """Sentiment lexicon reduced to three lookups.

    * words: word -> (polarity, subjectivity), the mean of the word's senses'
      non-null scores, 0 when a sense score is missing everywhere;
    * intensifiers: word -> mean intensity of its senses;
    * negators: set of words.
    Words are trimmed and lower-cased and languages are pooled.
    """

    def __init__(self, words: dict[str, tuple[float, float]], intensifiers: dict[str, float],
                 negators: set[str]):
        self.words = words
        self.intensifiers = intensifiers
        self.negators = negators

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "Lexicon":
        lx = lexicon.select(norm_word(F.col("word")).alias("w"), "role", "polarity",
                            "subjectivity", "intensity").where(F.col("w").isNotNull())
        words = (lx.where(F.col("role") == "word").groupBy("w")
                 .agg(F.coalesce(F.avg("polarity"), F.lit(0.0)).alias("p"),
                      F.coalesce(F.avg("subjectivity"), F.lit(0.0)).alias("s")).collect())
        intens = (lx.where(F.col("role") == "intensifier").groupBy("w")
                  .agg(F.avg("intensity").alias("f")).where(F.col("f").isNotNull()).collect())
        negs = lx.where(F.col("role") == "negator").select("w").distinct().collect()
        return cls({r.w: (float(r.p), float(r.s)) for r in words},
                   {r.w: float(r.f) for r in intens},
                   {r.w for r in negs})

    def word_map(self):
        if not self.words:
            return F.create_map().cast("map<string,struct<p:double,s:double>>")
        items = []
        for w in sorted(self.words):
            p, s = self.words[w]
            items += [F.lit(w), F.struct(F.lit(p).cast("double").alias("p"),
                                          F.lit(s).cast("double").alias("s"))]
        return F.create_map(*items)

    def intensifier_map(self):
        if not self.intensifiers:
            return F.create_map().cast("map<string,double>")
        items = []
        for w in sorted(self.intensifiers):
            items += [F.lit(w), F.lit(self.intensifiers[w]).cast("double")]
        return F.create_map(*items)

    def negator_array(self):
        return F.array(*[F.lit(w) for w in sorted(self.negators)]).cast("array<string>")
