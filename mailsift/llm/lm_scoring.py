"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word from the two words on either side of it. The
sum of the log probabilities that it gives to a document's words is the
document's score (Salazar et al., 2020).

The network knows the corpus's most frequent words; all others share hashed
entries, and each of them has its share of the entry's probability by its count in
the corpus. Counts of words that are not rare go to every task, those of all
others stay in a table and are joined. Counts and training cover all documents: each task trains on the
texts of its partition from the same start, and the word-weighted mean of the
tasks' parameters, formed by Spark, is the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_by_value
from ..sources.workspace import Workspace
from .text_map import SLICE, per_text

CLASSES = 32                 # a word is predicted as one of 32 classes, then as one of its 32 words
VOCABULARY = CLASSES * CLASSES
FREQUENT = 768               # entries of single words; the rest are shared by hash
SHARED = VOCABULARY - FREQUENT
RARE = 500_000               # a word is rare if it is less than one in so many; at most so many are not
AROUND = (-2, -1, 1, 2)
HIDDEN = 8
BATCH = 16384                # words of one step
REMEMBERED = 500_000         # rare words whose entry a task keeps at hand
SPACE = r"[\x09-\x0d\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"     # what str.split() splits at


class Places(dict):
    """Place of each word: that in the list of known words or, after those, that of its shared entry.

    Places of other words are remembered up to a bound.
    """

    def __init__(self, known: list[str]):
        super().__init__((w, i) for i, w in enumerate(known))
        self.known = len(known)

    def __missing__(self, word: str) -> int:
        place = self.known + crc32(word.encode()) % SHARED
        if len(self) < self.known + REMEMBERED:
            self[word] = place
        return place


class Vocabulary:
    """Words and their counts: ``known`` has those at hand, the most frequent first, and ``words`` all of them.

    ``counts`` is how often the corpus has each entry, ``kinds`` how many words share it.
    """

    def __init__(self, known: list[tuple[str, int]], counts: np.ndarray, kinds: np.ndarray, words: DataFrame):
        self.known, self.counts, self.words = [w for w, _ in known], counts, words
        own = min(FREQUENT, len(known))
        shared = np.array([FREQUENT + crc32(w.encode()) % SHARED for w in self.known[own:]], np.int64)
        #: Entry of each place.
        self.entries = np.concatenate([np.arange(own), shared, np.arange(FREQUENT, VOCABULARY)])
        # A word that was seen n times has n + 1 parts of its entry, and all unseen ones have one.
        parts = np.zeros(len(self.entries))
        parts[own:len(known)] = np.log1p([n for _, n in known[own:]])
        parts[own:] -= np.log(counts + kinds + 1)[self.entries[own:]]
        #: Log of each place's share of its entry; rare words lack the log of their own parts.
        self.shares = parts


def word_places(words: list[str], places: Places) -> np.ndarray:
    return np.fromiter(map(places.__getitem__, words), np.int64, len(words))


class Network:
    """Embeddings of the neighbours, one hidden layer, and a softmax in two steps."""

    def __init__(self, counts: np.ndarray, seed: int = 5):
        rng, share = np.random.default_rng(seed), (counts + 1.0).reshape(CLASSES, CLASSES)
        self.parts = {
            "near": rng.normal(0, 0.1, (len(AROUND), VOCABULARY + 1, HIDDEN)),
            "group": np.zeros((HIDDEN, CLASSES)), "group_bias": np.log(share.sum(1) / share.sum()),
            "word": np.zeros((CLASSES, HIDDEN, CLASSES)), "word_bias": np.log(share / share.sum(1, keepdims=True)),
        }
        self.parts = {k: v.astype(np.float32) for k, v in self.parts.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.parts.values()])

    def load(self, flat: np.ndarray) -> Network:
        at = 0
        for name, part in self.parts.items():
            self.parts[name] = flat[at:at + part.size].reshape(part.shape).astype(np.float32)
            at += part.size
        return self

    def log_probability(self, near: np.ndarray, ids: np.ndarray, slopes: bool = False):
        """Log probability of each word given its neighbours, grouped by class (``np.argsort`` of the ids
        divided by ``CLASSES``); with ``slopes``, also the slopes of the parameters."""
        p = self.parts
        order = np.argsort(ids // CLASSES, kind="stable")
        near, (group, word) = near[:, order], np.divmod(ids[order], CLASSES)
        rows, ends = np.arange(len(ids)), np.searchsorted(group, np.arange(CLASSES + 1))
        hidden = p["near"][0][near[0]]
        for k in range(1, len(AROUND)):
            hidden += p["near"][k][near[k]]
        np.tanh(hidden, out=hidden)
        by_group = softmax(hidden @ p["group"] + p["group_bias"])
        by_word = np.empty((len(ids), CLASSES), np.float32)
        for c in range(CLASSES):
            own = slice(ends[c], ends[c + 1])
            np.matmul(hidden[own], p["word"][c], out=by_word[own])
            by_word[own] += p["word_bias"][c]
        by_word = softmax(by_word)
        made = np.log(by_group[rows, group]) + np.log(by_word[rows, word])
        if not slopes:
            return made
        by_group[rows, group] -= 1
        by_word[rows, word] -= 1
        g = {"group": hidden.T @ by_group, "group_bias": by_group.sum(0),
             "near": np.empty_like(p["near"]), "word": np.empty_like(p["word"]), "word_bias": np.empty_like(p["word_bias"])}
        back = by_group @ p["group"].T
        for c in range(CLASSES):
            own = slice(ends[c], ends[c + 1])
            g["word"][c], g["word_bias"][c] = hidden[own].T @ by_word[own], by_word[own].sum(0)
            back[own] += by_word[own] @ p["word"][c].T
        back *= 1 - hidden * hidden
        back = np.ascontiguousarray(back.T, np.float64)
        for k in range(len(AROUND)):
            for h in range(HIDDEN):
                g["near"][k, :, h] = np.bincount(near[k], back[h], VOCABULARY + 1)
        return made, g


def softmax(x: np.ndarray) -> np.ndarray:
    """Row by row, in place; the parameters stay far from where exp overflows."""
    np.exp(np.minimum(x, 60, out=x), out=x)
    x /= x.sum(1, keepdims=True)
    return x


def neighbours(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours (one row for each place in ``AROUND``) and words of several texts; past an end stands an empty entry."""
    gap = np.full(2, VOCABULARY)
    line = np.concatenate([gap, *(x for ids in texts for x in (ids, gap))])
    at = np.flatnonzero(line != VOCABULARY)
    return np.stack([line[at + k] for k in AROUND]), line[at]


def count_words(documents: DataFrame, text: str, rare: int = RARE) -> Vocabulary:
    """Counts over all documents; of the words, only those that are not rare reach the driver."""
    work = Workspace(documents.sparkSession, "word-counts")
    words = documents.select(F.explode(F.split(F.lower(text), SPACE)).alias("word")).where("word != ''")
    words = work.save(words.groupBy("word").agg(F.count("*").alias("n")), "words")
    top = [tuple(r) for r in words.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    shared = words.groupBy((F.crc32("word") % SHARED).alias("entry")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    counts, kinds = np.zeros(VOCABULARY), np.zeros(VOCABULARY)
    for row in shared.collect():
        counts[FREQUENT + row.entry], kinds[FREQUENT + row.entry] = row.n, row.kinds
    least = counts.sum() / rare
    for i, (word, n) in enumerate(top):
        entry = FREQUENT + crc32(word.encode()) % SHARED
        counts[i] = n
        counts[entry] -= n
        kinds[entry] -= 1
    own = {w for w, _ in top}
    more = [tuple(r) for r in words.where(F.col("n") >= least).collect() if r.word not in own]
    return Vocabulary(top + more, counts, kinds, words)


def train(documents: DataFrame, text: str = "text", rate: float = 0.05, rare: int = RARE) -> tuple[Vocabulary, Network]:
    """One pass over all documents; without words, the network keeps its start."""
    vocabulary = count_words(documents, text, rare)
    counts, known, entries = vocabulary.counts, vocabulary.known[:FREQUENT], vocabulary.entries
    entries = np.r_[entries[:len(known)], entries[-SHARED:]]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, places, words = Network(counts), Places(known), 0
        seen = {k: np.full_like(v, 1e-3) for k, v in network.parts.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                near, ids = neighbours([entries[word_places((t or "").split(), places)]
                                        for t in batch.column(0).slice(at, SLICE).to_pylist()])
                for i in range(0, len(ids), BATCH):
                    _, slopes = network.log_probability(near[:, i:i + BATCH], ids[i:i + BATCH], slopes=True)
                    for name, slope in slopes.items():
                        seen[name] += slope * slope
                        network.parts[name] -= rate * slope / np.sqrt(seen[name])
                words += len(ids)
        if words:
            flat = network.flat().astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * words),
                                              pa.array(np.full(len(flat), float(words)))], ["at", "total", "words"])

    found = documents.select(F.lower(text)).mapInArrow(learn, "at long, total double, words double")
    rows = found.groupBy("at").agg((F.sum("total") / F.sum("words")).alias("mean")).collect()
    network = Network(counts)
    if rows:
        flat = np.zeros(len(rows), np.float32)
        flat[[r.at for r in rows]] = [r["mean"] for r in rows]
        network.load(flat)
    return vocabulary, network


def score(documents: DataFrame, vocabulary: Vocabulary, network: Network, key: str = "doc_id",
          text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``log_likelihood`` (the sum) and ``per_word`` (its mean) of every document.

    Null and empty texts have no words, a sum of 0 and a null mean.
    """
    known, entries, shares = vocabulary.known, vocabulary.entries, vocabulary.shares
    places = Places(known)

    def scored(content):
        words = (content or "").split()
        at = word_places(words, places)
        near, ids = neighbours([entries[at]])
        total = sum(float(network.log_probability(near[:, i:i + BATCH], ids[i:i + BATCH]).sum())
                    for i in range(0, len(ids), BATCH))
        return len(ids), total + float(shares[at].sum()), [words[i] for i in np.flatnonzero(at >= places.known)]

    work = Workspace(documents.sparkSession, "lm-scores")
    rows = per_text(documents.withColumn(text, F.lower(text)), scored, "n_words long, total double, rare array<string>",
                    key, text).withColumnRenamed(key, "id")
    rows = work.save(rows.withColumn("row", F.monotonically_increasing_id()), "scores")
    parts = rows.select("row", F.explode("rare").alias("word")).join(vocabulary.words, "word").groupBy("row").agg(
        F.sum(F.log1p("n")).alias("parts"))
    total = F.col("total") + F.coalesce("parts", F.lit(0.0))
    return rows.join(parts, "row", "left").select(
        F.col("id").alias(key), "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word"))


ship_by_value(__name__)
