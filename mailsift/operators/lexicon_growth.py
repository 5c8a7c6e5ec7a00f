"""Growing the sentiment lexicon: the polarity of a word from the company it keeps.

A mail's tone is the mean polarity of the seed words in it, compared with that of
all mails; a word's polarity is the mean tone of its mails. Tones are worked out
where the mails are read, for there are only as many seeds as a lexicon has
words. Words that share no mail with a seed learn from words that do, and so on
outwards, until no chain of shared mails is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.wordlists import norm_word
from mailsift.sources.workspace import Workspace


def known_words(lexicon: DataFrame) -> DataFrame:
    """``word``, ``listed`` and ``seed``: scored words, of which those with an odd number of letters are seeds."""
    scored = lexicon.where("role = 'word'").groupBy(norm_word(F.col("word")).alias("word")).agg(F.avg("polarity").alias("listed"))
    return scored.where("word IS NOT NULL AND listed <> 0").withColumn("seed", F.char_length("word") % 2 == 1)


def _first_estimates(mails: DataFrame, seeds: dict[str, float]) -> DataFrame:
    """Every word with the number of its mails and its polarity, null where no mail has another word that is a seed."""
    listed = F.create_map(*(F.lit(x) for item in seeds.items() for x in item)).cast("map<string,double>")
    # Few words of a mail are seeds; only those are looked up one by one.
    scores = F.transform(F.array_intersect("words", F.map_keys(listed)), lambda w: F.try_element_at(listed, w))
    total = F.aggregate(scores, F.lit(0.0), lambda a, b: a + b)
    words = mails.select(total.alias("total"), F.size(scores).alias("seeds"), F.explode("words").alias("word"))
    # A seed's own polarity is no evidence for it. The seeds are a part of the lexicon, which does not grow with the mail.
    own = mails.sparkSession.createDataFrame(list(seeds.items()), "word string, own double")
    tone = (F.col("total") - F.coalesce("own", F.lit(0.0))) / F.nullif(F.col("seeds") - F.col("own").isNotNull().cast("int"), F.lit(0))
    return words.join(F.broadcast(own), "word", "left").select("word", tone.alias("tone")).groupBy("word").agg(
        F.count("*").alias("mails"), F.count("tone").alias("heard"), F.sum("tone").alias("tones")).select(
        "word", "mails", "heard", "tones", (F.col("tones") / F.nullif("heard", F.lit(0))).alias("polarity"))


def _reach_out(mails: DataFrame, words: DataFrame, seeds: list[str], work: Workspace) -> DataFrame:
    """Fill null polarities from words that share a mail, round by round.

    Only mails without seeds matter: all words of the others are reached."""
    far = work.save(mails.where(~F.arrays_overlap("words", F.array(*map(F.lit, seeds)).cast("array<string>"))).select(
        "mail_id", F.explode("words").alias("word")), "far")
    rounds = 0
    while True:
        tones = far.join(words.where("polarity IS NOT NULL"), "word").groupBy("mail_id").agg(F.avg("polarity").alias("tone"))
        reached = far.join(words.where("polarity IS NULL").select("word"), "word").join(tones, "mail_id").groupBy("word").agg(
            F.avg("tone").alias("tone"))
        reached = work.save(reached, f"reached-{rounds}")
        if reached.isEmpty():
            return words
        words = work.save(words.join(reached, "word", "left").select(
            "word", "mails", F.coalesce("polarity", "tone").alias("polarity")), f"words-{rounds}")
        rounds += 1


def grow_lexicon(mails: DataFrame, known: DataFrame, least_mails: int = 20) -> DataFrame:
    """``word``, ``mails`` and ``polarity`` of the words in ``least_mails`` mails or more that are not seeds.

    ``mails`` has ``mail_id`` and ``tokens``; ``known`` comes from :func:`known_words`.
    Polarities are brought to the scale of the lexicon, on which the seeds'
    estimates fit their listed values best. Words that nothing links to a seed get null.
    """
    work = Workspace(mails.sparkSession, "lexicon-growth")
    mails = mails.select("mail_id", F.array_distinct("tokens").alias("words"))
    seeds = {r.word: r.listed for r in known.where("seed").collect()}
    if not seeds:
        return mails.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("mails")).where(
            F.col("mails") >= least_mails).withColumn("polarity", F.lit(None).cast("double"))
    words = work.save(_first_estimates(mails, seeds), "words")
    usual = words.agg(F.sum("tones") / F.nullif(F.sum("heard"), F.lit(0))).first()[0] or 0.0
    words = words.select("word", "mails", (F.col("polarity") - usual).alias("polarity"))
    own = known.where("seed").join(words, "word").agg(
        (F.sum(F.col("listed") * F.col("polarity")) / F.nullif(F.sum(F.col("polarity") ** 2), F.lit(0.0))).alias("scale"))
    scale = own.first().scale
    scale = scale if scale and scale > 0 else 1.0
    # A seed is as good as heard, even where it is the only seed of its mails.
    is_seed = F.col("word").isin(list(seeds))
    words = words.withColumn("polarity", F.when(is_seed, F.coalesce("polarity", F.lit(0.0))).otherwise(F.col("polarity")))
    words = _reach_out(mails, words, list(seeds), work)
    polarity = F.when(F.col("polarity").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.round(F.col("polarity") * scale, 9))))
    return words.where(~is_seed & (F.col("mails") >= least_mails)).select("word", "mails", polarity.alias("polarity"))


def hidden_quality(grown: DataFrame, known: DataFrame) -> DataFrame:
    """How often hidden words got their listed sign: ``words``, ``right_share`` and the ``majority_share`` of one sign."""
    both = grown.join(known.where("NOT seed"), "word")
    positive = F.avg((F.col("listed") > 0).cast("int"))
    return both.agg(F.count("*").alias("words"), F.avg(F.coalesce(F.signum("polarity") == F.signum("listed"), F.lit(False)).cast("int"))
                    .alias("right_share"), F.greatest(positive, 1 - positive).alias("majority_share"))


def as_lexicon(grown: DataFrame, known: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Seeds, estimates, and the intensifiers and negators of ``lexicon``, as a table like it."""
    scored = known.where("seed").select("word", F.col("listed").alias("polarity")).union(
        grown.where("polarity IS NOT NULL").select("word", "polarity"))
    entries = scored.select("word", F.lit("word").alias("role"), "polarity", F.lit(1.0).alias("intensity"))
    return entries.unionByName(lexicon.where("role <> 'word'"), allowMissingColumns=True).select(lexicon.columns)
