"""Text analytics over stored mails: tokens, key phrases, summaries, scores.

The unit of analysis is one distinct (mail_id, ingest_ts, body) of the store.
Per-mail work (sentences, tokens, PageRank on the mail's own word graph,
sentence selection, lexicon scores) is row-local: it runs where the row is,
with no shuffle. The de-duplication of units is the only shuffle; it also
spreads large bodies evenly over tasks before the expensive per-row work.

Store-wide rankings (phrase frequencies, per-sender phrases, the corpus word
graph) are ordinary aggregations and joins over the per-mail results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsift.functions.sentiment import with_sentiment
from mailsift.functions.text import kept_flags, kept_words, sentence_tokens, sentences, stop_array, tokenize
from mailsift.functions.textrank import DAMPING, ITERATIONS, WINDOW, textrank
from mailsift.functions.wordlists import Lexicon


def spread(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition rows over ``partitions`` tasks (default: the session's
    shuffle partitions) ahead of CPU-heavy per-row work. An explicit count
    keeps adaptive execution from merging the tasks back into a few because
    the bytes are small while the work per byte is large."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def ensure_parallel(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread ``df`` over at least the cluster's default parallelism before
    CPU-heavy row-local work, but only when it has fewer partitions (a few
    large input files, a small micro-batch); otherwise leave it in place and
    avoid a shuffle."""
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def text_units(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct (mail_id, ingest_ts, message [, extra...]) with a non-null body.

    One shuffle, hash-partitioned on (mail_id, ingest_ts): it both removes
    repeated documents (copies share those keys) and spreads the bodies over
    all tasks for the per-mail text work that follows."""
    cols = ["mail_id", "ingest_ts", "message"] + (extra or [])
    rows = parsed.where(F.col("message").isNotNull()).select(*cols)
    return spread(rows, "mail_id", "ingest_ts").dropDuplicates(cols)


def with_text_arrays(units: DataFrame, stop_words: list[str]) -> DataFrame:
    """Adds sents, toks (per sentence) and kept (per token) arrays."""
    return (units.withColumn("sents", sentences(F.col("message")))
            .withColumn("toks", sentence_tokens(F.col("sents")))
            .withColumn("kept", kept_flags(F.col("toks"), stop_words)))


def token_annotate(units: DataFrame, stop_words: list[str]) -> DataFrame:
    """One row per token: mail_id, ingest_ts, sent_id, pos, token, kept."""
    arr = with_text_arrays(units, stop_words)
    per_sentence = arr.select("mail_id", "ingest_ts",
                              F.posexplode(F.arrays_zip(F.col("toks").alias("t"),
                                                        F.col("kept").alias("k")))
                              .alias("sent_id", "s"))
    per_token = per_sentence.select("mail_id", "ingest_ts", "sent_id",
                                    F.posexplode(F.arrays_zip(F.col("s.t").alias("token"),
                                                              F.col("s.k").alias("kept")))
                                    .alias("pos", "x"))
    return per_token.select("mail_id", "ingest_ts", F.col("sent_id").cast("int"),
                            F.col("pos").cast("int"), F.col("x.token").alias("token"),
                            F.col("x.kept").alias("kept"))


def with_textrank(units: DataFrame, stop_words: list[str], n_phrases: int = 2,
                  n_sentences: int = 2, sep: str = "") -> DataFrame:
    """Adds ``tr`` = struct(phrases, scores, summary)."""
    arr = with_text_arrays(units, stop_words)
    return arr.withColumn("tr", textrank(F.col("sents"), F.col("toks"), F.col("kept"),
                                         n_phrases, n_sentences, sep)).drop("sents", "toks", "kept")


def top_phrases(ranked_units: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (unit, top phrase): keep..., rank, phrase, score."""
    keep = keep or ["mail_id", "ingest_ts"]
    return (ranked_units.select(*keep, F.posexplode(F.arrays_zip(F.col("tr.phrases").alias("phrase"),
                                                                  F.col("tr.scores").alias("score")))
                                .alias("i", "p"))
            .select(*keep, (F.col("i") + 1).cast("int").alias("rank"),
                    F.col("p.phrase").alias("phrase"), F.col("p.score").alias("score")))


def textrank_keyphrases(units: DataFrame, stop_words: list[str], k: int = 2) -> DataFrame:
    return top_phrases(with_textrank(units, stop_words, n_phrases=k))


def extractive_summaries(units: DataFrame, stop_words: list[str], n_phrases: int = 2,
                         n_sentences: int = 2, sep: str = "") -> DataFrame:
    return (with_textrank(units, stop_words, n_phrases, n_sentences, sep)
            .select("mail_id", "ingest_ts", F.col("tr.summary").alias("summary")))


def sentiment_scores(units: DataFrame, lexicon: Lexicon) -> DataFrame:
    return with_sentiment(units, "message", lexicon).select("mail_id", "ingest_ts", "polarity",
                                                            "subjectivity")


def _count_in(toks, words):
    return F.size(F.filter(toks, lambda t: F.array_contains(words, t))).cast("long")


def language_detect(units: DataFrame, stops_by_lang: dict[str, list[str]]) -> DataFrame:
    """lang with the most stop-word hits (null on a tie, including all zero)."""
    toks = tokenize(F.lower(F.col("message")))
    langs = sorted(stops_by_lang)
    counts = [_count_in(toks, stop_array(stops_by_lang[lg])).alias(lg) for lg in langs]
    scored = units.select("mail_id", "ingest_ts", F.struct(*counts).alias("c"))
    if not langs:
        return scored.select("mail_id", "ingest_ts", F.lit(None).cast("string").alias("lang"),
                             F.lit(0).cast("long").alias("hits"))
    best = F.greatest(*[F.col("c")[lg] for lg in langs]) if len(langs) > 1 else F.col("c")[langs[0]]
    n_best = sum((F.col("c")[lg] == best).cast("int") for lg in langs)
    winner = F.coalesce(*[F.when(F.col("c")[lg] == best, F.lit(lg)) for lg in langs])
    return scored.select("mail_id", "ingest_ts",
                         F.when((n_best == 1) & (best > 0), winner).alias("lang"),
                         best.alias("hits"))


def keyphrase_frequency(phrases: DataFrame, k: int = 100) -> DataFrame:
    """phrases: (mail_id, phrase) rows of units' top phrases."""
    counts = (phrases.select("mail_id", "phrase").distinct().groupBy("phrase")
              .agg(F.count(F.lit(1)).alias("mails")))
    order = [F.col("mails").desc(), F.col("phrase").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "phrase", "mails")


def sender_keyphrases(phrases: DataFrame, k: int = 5) -> DataFrame:
    """phrases: (from, mail_id, phrase). Top ``k`` phrases per sender.

    ``row_number() <= k`` over a per-sender window is planned with a group
    limit below the shuffle, so each task forwards at most k rows per sender
    and a hot sender never reaches one task whole."""
    counts = (phrases.where(F.col("from").isNotNull()).select("from", "mail_id", "phrase")
              .distinct().groupBy("from", "phrase").agg(F.count(F.lit(1)).alias("mails")))
    w = Window.partitionBy("from").orderBy(F.col("mails").desc(), F.col("phrase").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("from", F.col("rank").cast("int").alias("rank"), "phrase", "mails"))


def kept_tokens(mails: DataFrame, stop_words: list[str]) -> DataFrame:
    """``mail_id`` and ``tokens``: the kept tokens of ``message`` in order, empty for a null body."""
    return mails.select("mail_id", kept_words(F.coalesce("message", F.lit("")), stop_words).alias("tokens"))


def kept_sequences(units: DataFrame, stop_words: list[str]) -> DataFrame:
    """One row per sentence: its array of kept tokens."""
    arr = with_text_arrays(units, stop_words)
    seqs = arr.select(F.explode(F.arrays_zip(F.col("toks").alias("t"), F.col("kept").alias("k")))
                      .alias("s"))
    return seqs.select(F.filter(F.arrays_zip(F.col("s.t").alias("t"), F.col("s.k").alias("k")),
                                lambda x: x["k"]).alias("z")).select(
        F.transform("z", lambda x: x["t"]).alias("seq"))


def cooccurrence_edges(seqs: DataFrame) -> DataFrame:
    """Undirected weighted edges (a, b, w) with a < b, summed over all sentences.

    Pairs 1 to 3 positions apart are the sequence zipped with itself shifted
    by 1, 2 and 3 (``slice``), so no per-element lambda runs; one explode,
    then an aggregation with map-side combining."""
    shifted = [F.arrays_zip(F.col("seq").alias("x"), F.slice("seq", d + 1, F.size("seq")).alias("y"))
               for d in range(1, WINDOW + 1)]
    pairs = seqs.select(F.explode(F.concat(*shifted)).alias("p")).select("p.x", "p.y")
    pairs = pairs.where(F.col("y").isNotNull() & (F.col("x") != F.col("y")))
    return (pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("w")))


def corpus_pagerank(seqs: DataFrame, checkpoint_every: int = 5,
                    partitions: int | None = None) -> DataFrame:
    """Weighted PageRank over one co-occurrence graph of all sentences.

    Nodes are distinct kept tokens, edges are summed pair counts (one
    aggregation with map-side combining). The directed edge list, with each
    edge's share of its source's out-weight, is hash-partitioned by source
    once and cached. Each of the 20 iterations sends rank along the edges and
    sums it per target (one shuffle of partial sums), then adds the rank of
    nodes without edges spread evenly (a scalar per iteration).

    ``partitions`` (the session's shuffle partitions if not given) is the number
    of parts of edges and ranks. Lineage is cut with reliable checkpoints every
    ``checkpoint_every`` iterations, so a lost executor recomputes at most
    that many iterations.
    """
    spark = seqs.sparkSession
    nodes = seqs.select(F.explode("seq").alias("node")).distinct()
    edges = cooccurrence_edges(seqs).persist()
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    directed = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w"))
    out_w = directed.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (directed.join(out_w, "src")
             .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
             .repartition(partitions, "src").checkpoint())
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    base = (nodes.join(has_out, "node", "left")
            .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
            .repartition(partitions, "node").checkpoint())
    n = base.count()
    edges.unpersist()
    if n == 0:
        return base.select("node", F.lit(0.0).alias("rank"))

    ranks = base.select("node", "has_out", F.lit(1.0 / n).alias("rank")).persist()

    def dangling_mass(r: DataFrame) -> float:
        # Also materializes the cached ranks of this iteration.
        return r.agg(F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("d")).first()["d"] or 0.0

    dangling = dangling_mass(ranks)
    for it in range(ITERATIONS):
        flow = (links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("flow")))
        new = (base.join(flow.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "has_out",
                       (F.lit((1.0 - DAMPING) / n)
                        + F.lit(DAMPING) * (F.coalesce("flow", F.lit(0.0)) + F.lit(dangling / n)))
                       .alias("rank")))
        if (it + 1) % checkpoint_every == 0:
            new = new.checkpoint()
        new = new.persist()
        dangling = dangling_mass(new)
        ranks.unpersist()
        ranks = new
    return ranks.select("node", "rank")


def corpus_textrank(seqs: DataFrame, k: int = 100) -> DataFrame:
    ranks = corpus_pagerank(seqs).select(F.col("node").alias("word"),
                                          F.round("rank", 9).alias("score"))
    order = [F.col("score").desc(), F.col("word").asc()]
    top = ranks.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "word", "score")
