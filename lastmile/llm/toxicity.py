"""Toxicity scores from a sparse linear model.

Texts are described by hashed words, their first letters, word pairs and pairs
with one word between them.  FTRL-proximal logistic regression learns from labelled texts: each
weight has its own learning rate, and an L1 penalty keeps all but the telling
weights at exactly zero, so the model is small enough to send to every task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.common import mix64, shingle_hashes, word_hashes

BITS = 20                       # weights: 2 ** BITS, at most 8 MB
TRAINING_ROWS = 20_000          # labelled texts to learn from, drawn by hash
PASSES = 4
ALPHA, BETA, L1, L2 = 0.3, 1.0, 10.0, 1.0
STEM = 5                        # letters that inflected forms of a word share


def features(text: str | None) -> np.ndarray:
    """Distinct hashed features of a whole text (null: none)."""
    plain = [w.strip(".,;:!?\"'()[]#*$%&|") for w in (text or "").lower().split()]
    words = word_hashes(plain)
    stems = np.unique(word_hashes([w[:STEM] for w in plain if len(w) > STEM])) ^ np.uint64(STEM)
    skipped = mix64(words[:-2] * np.uint64(3) + mix64(words[2:])) if len(words) > 2 else words[:0]
    found = np.concatenate([mix64(words), mix64(stems), shingle_hashes(words, 2), skipped])
    return np.unique(found >> np.uint64(64 - BITS)).astype(np.int64)


class FtrlModel:
    """Per-coordinate FTRL-proximal state; weights follow from it on demand."""

    def __init__(self):
        self.z = np.zeros((1 << BITS) + 1)      # the last coordinate is the bias
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        w = -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2)
        return np.where(np.abs(z) <= L1, 0.0, w)

    def learn(self, found: np.ndarray, label: int) -> None:
        at = np.append(found, 1 << BITS)
        w = self.weights(at)
        g = probability(w.sum()) - label
        rate = (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / ALPHA
        self.z[at] += g - rate * w
        self.n[at] += g * g


def probability(total: float) -> float:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero weights as (feature, weight), the bias last as feature ``2 ** BITS``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels are left out.
    At most ``rows`` labelled documents are used, those with the smallest hash of
    their id, so the sample is the same on every run and its size is bounded.  Of
    documents that share an id, one is used.
    """
    chosen = (labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    order = F.xxhash64("doc_id", "text")
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic")
              .agg(F.min(order).alias("order"), F.min_by("text", order).alias("text")))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("order")
        model = FtrlModel()
        rows = [(features(t), y) for t, y in zip(part["text"], part["toxic"])]
        for _ in range(PASSES):
            for found, y in rows:
                model.learn(found, y)
        w = model.weights(np.arange((1 << BITS) + 1))
        at = np.flatnonzero(w)
        return pd.DataFrame({"feature": at, "weight": w[at]})

    found = sample.groupBy().applyInPandas(fit, "feature long, weight double").toPandas()
    return found["feature"].to_numpy(np.int64), found["weight"].to_numpy(float)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null texts score like empty ones."""
    at, values = model
    sent = docs.sparkSession.sparkContext.broadcast((at, values))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        dense = np.zeros((1 << BITS) + 1)
        dense[sent.value[0]] = sent.value[1]
        return pd.Series([probability(dense[-1] + dense[features(t)].sum()) for t in texts], dtype=float)

    return docs.select("doc_id", score("text").alias("score"))
