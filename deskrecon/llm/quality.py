"""Document quality scores learned from preference pairs (Bradley-Terry)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskrecon.llm import corpus

# A text is accepted from this score on.
ACCEPT = 0.7
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_GROUPS = [
    range(65, 91), range(97, 123), range(48, 58), range(128, 256), b" ", b"\n", b"!?", b".", b",", b"|", b"#$%&*@^~", b"<>{}[]()", _PUNCTUATION,
]
_CLASSES = np.zeros((256, len(_GROUPS)))
for _i, _group in enumerate(_GROUPS):
    _CLASSES[list(_group), _i] = 1


def features(text: str | None) -> np.ndarray:
    """Shape of a text, independent of its language: shares of character classes, word lengths and repetition."""
    data = (text or "").encode("utf-8", "replace")
    words = data.lower().split()
    n, chars = max(1, len(words)), max(1, len(data))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / chars
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    distinct = len(set(words))
    repeated = sum(map(bytes.__eq__, words, words[1:])) / n
    ended = sum(w[-1] in _PUNCTUATION for w in words) / n
    lone = sum(w.isalnum() is False and len(w) == 1 for w in words) / n
    return np.concatenate((
        np.sqrt(shares),
        [np.log1p(len(words)), np.log1p(distinct) - np.log1p(len(words)), lengths.mean() / 10, lengths.std() / 10,
         np.sqrt(repeated), np.sqrt(ended), np.sqrt(lone), (lengths > 20).mean()],
    ))


@dataclass(frozen=True)
class PreferenceModel:
    """Linear strength of a text with the strength at which texts are accepted."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.mean) / self.scale, -5, 5)
        return np.hstack((z, z * z)) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1, equal to ``ACCEPT`` at the cut."""
        odds = np.clip(self.strength(rows) - self.cut + np.log(ACCEPT / (1 - ACCEPT)), -30, 30)
        return 1 / (1 + np.exp(-odds))


def fit(rows: np.ndarray, good: np.ndarray, pairs: int = 50_000, penalty: float = 1e-3, seed: int = 5) -> PreferenceModel:
    """Learn strengths from random pairs of a good and a bad text.

    The chance that the good one wins is the logistic function of the difference
    of their strengths; Newton steps minimise its loss. The cut is the quantile
    of the strengths that leaves out the share of bad texts. If either kind is
    missing there is nothing to learn and every text is accepted.
    """
    mean, scale = (rows.mean(axis=0), rows.std(axis=0) + 1e-6) if len(rows) else (np.zeros(rows.shape[1]), np.ones(rows.shape[1]))
    model = PreferenceModel(mean, scale, np.zeros(2 * rows.shape[1]), 0.0)
    if good.all() or not good.any():
        return PreferenceModel(mean, scale, model.weights, -1.0)
    z = np.clip((rows - mean) / scale, -5, 5)
    z = np.hstack((z, z * z))
    rng = np.random.default_rng(seed)
    difference = z[rng.choice(np.flatnonzero(good), pairs)] - z[rng.choice(np.flatnonzero(~good), pairs)]
    weights = np.zeros(z.shape[1])
    for _ in range(25):
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        gradient = difference.T @ lost / pairs - penalty * weights
        curvature = (difference * (lost * (1 - lost))[:, None]).T @ difference / pairs + penalty * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    strengths = np.sort(z @ weights)
    bad = int((~good).sum())
    return PreferenceModel(mean, scale, weights, float(strengths[bad - 1:bad + 1].mean()))


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> PreferenceModel:
    """Fit on labelled documents of the training folds.

    At most ``max_labelled`` labels are used, those whose hashed ids are smallest,
    which bounds what reaches the driver. Labels that are null or neither 0 nor
    1 are ignored.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & ~corpus.held_out("doc_id", 4))
        .select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
        .orderBy(F.xxhash64("id"), "good").limit(max_labelled)
    )

    @F.pandas_udf("array<double>")
    def shape(text: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in text], dtype=object)

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("good", shape("text")).collect()
    known = np.array([r[1] for r in rows]).reshape(len(rows), len(features("")))
    return fit(known, np.array([r[0] == 1 for r in rows], bool))


def score(text: Column, model: PreferenceModel) -> Column:
    """Quality of a text from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([features(t) for t in texts])) if len(texts) else [], dtype=float)

    return quality(text)


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is of good quality, with all their columns."""
    return docs.where(score(F.col("text"), learn(docs, labels)) >= ACCEPT)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    docs = corpus.read(spark, root, "documents").select("doc_id", "text")
    model = learn(docs, corpus.read(spark, root, "labels"))
    return docs.select(
        "doc_id", corpus.held_out("doc_id", 4).alias("held_out"), score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
