"""Document quality by a factorisation machine.

Features are the hashed words of the whole text, how it is built (shares of
capitals, symbols, repeated words and lines, lengths; each as one of 16 steps)
and numeric metadata columns. Besides a weight, each feature has a short
vector, and every pair of features adds the product of their vectors; the sum
over all pairs is half of (square of the sum - sum of the squares), so a text is
scored in time linear in its features (Rendle, 2010).

The model is fitted in numpy on at most ``max_train`` labelled documents; only
their features reach the driver. Scoring runs on the executors, row by row.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_by_value
from .text_map import per_text

WORDS = 1 << 14      # buckets of hashed words
STEPS = 16           # steps of each structure statistic
STATS = 12
RANK = 8
THRESHOLD = 0.3      # least score of a document worth keeping


def structure(text: str) -> list[float]:
    """Statistics in [0, 1] of how a text is built, whatever its words mean."""
    data = text.encode()
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n, size = max(1, len(words)), max(1, len(data))
    without = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    return [
        without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        without(b"#*$%&|<>{}[]\\^~_=@"),
        without(b"!?"),
        without(b"0123456789"),
        without(b".,;:"),
        without(b"\n"),
        len(set(words)) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        min(1.0, size / n / 32),
        min(1.0, math.log2(1 + len(words)) / 16),
    ]


def features(text: str | None, *metadata) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one document; a null text counts as empty."""
    text = text or ""
    words = np.fromiter(map(crc32, text.encode().split()), np.uint32) & np.uint32(WORDS - 1)
    ids, counts = np.unique(words, return_counts=True)
    stats = structure(text)
    stats.append(sum(0.0 if x is None or x != x else min(1.0, math.log2(1 + abs(x)) / 24)
                     for x in metadata) / max(1, len(metadata)))
    steps = [WORDS + i * STEPS + min(STEPS - 1, int(STEPS * math.sqrt(x))) for i, x in enumerate(stats)]
    values = counts / max(1.0, math.sqrt(float(counts @ counts)))
    return (np.concatenate([ids, np.array(steps)]).astype(np.int32),
            np.concatenate([values, np.ones(len(steps))]).astype(np.float32))


class Model:
    """Bias, weights and vectors of a factorisation machine."""

    def __init__(self, rank: int = RANK, seed: int = 1):
        size = WORDS + STATS * STEPS
        self.bias = 0.0
        self.weights = np.zeros(size, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.02, (size, rank)).astype(np.float32)

    def score(self, ids: np.ndarray, values: np.ndarray) -> float:
        v = self.vectors[ids] * values[:, None]
        pairs = 0.5 * float((v.sum(0) ** 2).sum() - (v * v).sum())
        x = self.bias + float(self.weights[ids] @ values) + pairs
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 8,
        batch: int = 64, rate: float = 0.05, decay: float = 1e-5) -> Model:
    """Fit on feature rows and 0/1 labels by AdaGrad on the log loss; no rows give 0.5 for all."""
    model, rng = Model(), np.random.default_rng(7)
    if not len(rows):
        return model
    share = min(0.999, max(0.001, float(np.mean(labels))))
    model.bias = math.log(share / (1 - share))
    seen_w, seen_v, seen_b = np.full_like(model.weights, 1e-6), np.full_like(model.vectors, 1e-6), 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            part = order[at:at + batch]
            sizes = np.array([len(rows[i][0]) for i in part])
            ids = np.concatenate([rows[i][0] for i in part])
            values = np.concatenate([rows[i][1] for i in part])
            starts, row = np.r_[0, np.cumsum(sizes)[:-1]], np.repeat(np.arange(len(part)), sizes)
            v = model.vectors[ids] * values[:, None]
            total = np.add.reduceat(v, starts)
            x = (model.bias + np.add.reduceat(model.weights[ids] * values, starts)
                 + 0.5 * ((total ** 2).sum(1) - np.add.reduceat((v * v).sum(1), starts)))
            miss = (1 / (1 + np.exp(-np.clip(x, -30, 30))) - labels[part]) / len(part)
            step = (miss[row] * values).astype(np.float32)
            touched, where = np.unique(ids, return_inverse=True)
            g = np.bincount(where, step, len(touched)) + decay * model.weights[touched]
            seen_w[touched] += g * g
            model.weights[touched] -= rate * g / np.sqrt(seen_w[touched])
            slope = step[:, None] * (total[row] - v)
            g = np.stack([np.bincount(where, slope[:, k], len(touched)) for k in range(slope.shape[1])], 1)
            g += decay * model.vectors[touched]
            seen_v[touched] += g * g
            model.vectors[touched] -= rate * 0.2 * g / np.sqrt(seen_v[touched])
            seen_b += miss.sum() ** 2
            model.bias -= rate * miss.sum() / math.sqrt(seen_b)
    return model


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
          text: str = "text", metadata: tuple[str, ...] = (), max_train: int = 8_000) -> Model:
    """Fit on the labelled documents, or on ``max_train`` of them chosen by a hash of the key.

    Labels that are null, or whose document is missing, are left out. The chosen
    keys are broadcast: ``max_train`` bounds them.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("k"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("k"), "k", "label").limit(max_train))
    known = documents.select(F.col(key).alias("k"), F.col(text).alias("text"), *metadata).join(
        F.broadcast(chosen), "k")

    def made(content, label, *more):
        ids, values = features(content, *more)
        return label, ids, values

    rows = sorted(per_text(known, made, "label int, ids array<int>, vals array<float>", key="k",
                           more=("label", *metadata)).collect(), key=lambda r: (str(r.k), r.label))
    return fit([(np.array(r.ids, np.int32), np.array(r.vals, np.float32)) for r in rows],
               np.array([r.label for r in rows], np.float64))


def score_of(model: Model, text: str = "text", metadata: tuple[str, ...] = ()) -> Column:
    """Score of each row's text as a column expression."""
    @F.pandas_udf("double")
    def scored(*columns: pd.Series) -> pd.Series:
        return pd.Series([model.score(*features(*row)) for row in zip(*columns)], dtype="float64")

    return scored(text, *metadata)


def score(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text",
          metadata: tuple[str, ...] = (), threshold: float = THRESHOLD) -> DataFrame:
    """``key``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    One row for each row of ``documents``. Null and empty texts are scored by
    structure and metadata alone.
    """
    return documents.select(key, score_of(model, text, metadata).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


ship_by_value(__name__)
