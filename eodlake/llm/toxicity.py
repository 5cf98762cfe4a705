"""A linear toxicity classifier on character n-grams scaled by log-count ratios.

Each text is the set of its hashed character n-grams. On the training rows a naive Bayes
ratio tells how much oftener an n-gram occurs in toxic texts; n-grams whose ratio
could be chance are left out. A logistic regression then weighs the rest, each
scaled by its ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.llm.hashing import U64, combine

SIZES = (3, 4, 5)
FEATURES = 1 << 18
# The classifier learns from at most this many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 8_000
# A ratio counts from this many standard errors on.
CLEAR = 3.0
STEPS, RATE, PENALTY = 400, 0.05, 1e-3


def ngram_features(text: str) -> np.ndarray:
    """The feature number of every n-gram of the text in lower case, repeats included."""
    chars = np.frombuffer(" ".join(["", *text.lower().split(), ""]).encode("utf-32-le", "replace"), dtype=np.uint32)
    chars = chars.astype(U64)
    found = [combine(chars, list(range(n)), max(0, len(chars) - n + 1)) >> U64(64 - 18) for n in SIZES]
    return np.concatenate(found).astype(np.int32)


@dataclass
class ToxicityModel:
    """Weight of each feature, zero for most, and the bias."""

    weights: np.ndarray
    bias: float

    def probability(self, text: str | None) -> float:
        found = ngram_features(text or "")
        telling = np.unique(found[self.weights[found] != 0])
        return float(1 / (1 + np.exp(-(self.bias + self.weights[telling].sum(dtype=np.float64)))))

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic; a NULL text counts as empty."""
        model = self

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return texts.map(model.probability, na_action=None).astype("float64")

        return toxicity(text)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each n-gram, how many of a task's texts hold it and how many of these are toxic. The number
    after the last n-gram's counts all texts."""
    texts, toxic = np.zeros((2, FEATURES + 1), dtype=np.int64)
    for batch in batches:
        for label, text in zip(batch["toxic"], batch["text"]):
            found = np.append(np.unique(ngram_features(text or "")), FEATURES)
            texts[found] += 1
            toxic[found] += label
    held = np.flatnonzero(texts)
    yield pd.DataFrame({"feature": held, "texts": texts[held], "toxic": toxic[held]})


def _ratios(p: np.ndarray, q: np.ndarray, positive: float, negative: float) -> np.ndarray:
    """Each n-gram's ratio, 0 if it could be chance. ``p`` and ``q`` are the toxic and the other texts that
    hold it, plus one each."""
    ratio = np.log(p / (positive + 2)) - np.log(q / (negative + 2))
    ratio[np.abs(ratio) < CLEAR * np.sqrt(1 / p + 1 / q)] = 0
    return ratio


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    toxic = rows["toxic"].to_numpy(dtype=np.float64)
    sets = [np.frombuffer(b, dtype=np.int32) for b in rows["features"]]
    positive, negative = toxic.sum(), len(toxic) - toxic.sum()
    weights, bias = np.zeros(FEATURES), np.log((positive + 1) / (negative + 1))
    if positive and negative:
        # Counted text by text, as most n-grams turn out to tell nothing and never need to lie side by side.
        p, q = np.ones(FEATURES), np.ones(FEATURES)
        for label, found in zip(toxic, sets):
            p[found] += label
            q[found] += 1 - label
        ratio = _ratios(p, q, positive, negative)
        sets = [found[ratio[found] != 0] for found in sets]
        row, flat = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        scale, w, first, second = ratio[flat], np.zeros(FEATURES + 1), 0.0, 0.0
        w[-1] = bias
        for step in range(1, STEPS + 1):
            z = np.bincount(row, weights=scale * w[flat], minlength=len(toxic)) + w[-1]
            error = 1 / (1 + np.exp(-np.clip(z, -500, 500))) - toxic
            slope = np.append(np.bincount(flat, weights=scale * error[row], minlength=FEATURES), error.sum()) / len(toxic)
            slope[:-1] += PENALTY * w[:-1]
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            w -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = w[:-1] * ratio, w[-1]
    return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()], "bias": [float(bias)]})


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from the texts of ``docs`` and ``labels`` (doc_id, toxic 0 or 1).

    At most ``TRAINING_ROWS`` labelled ids are used, those with the smallest hashes, so a
    rerun chooses the same. Labels without an id or a value are ignored; NULL texts
    count as empty. Without labelled rows of both kinds every text gets the same
    score, the smoothed share of toxic rows.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_ROWS)

    # The chosen ids are at most TRAINING_ROWS rows of two numbers.
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = rows.select("toxic", "text")
    counts = rows.mapInPandas(_count, "feature int, texts long, toxic long").groupBy("feature")
    # One row for each n-gram at most.
    found = counts.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).toArrow().to_pandas()
    if found.empty:
        return ToxicityModel(np.zeros(FEATURES, dtype=np.float32), 0.0)
    texts, toxic = np.zeros((2, FEATURES + 1))
    texts[found["feature"]], toxic[found["feature"]] = found["texts"], found["toxic"]
    clean = texts - toxic
    telling = _ratios(toxic[:-1] + 1, clean[:-1] + 1, toxic[-1], clean[-1]) != 0

    def told(text: str | None) -> bytes:
        held = ngram_features(text or "")
        return np.unique(held[telling[held]]).tobytes()

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(told, na_action=None)

    # One task fits the weights, so it gets only the n-grams that tell something, a small part of all.
    fitted = rows.select("toxic", features("text").alias("features")).groupBy().applyInPandas(_fit, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(fitted["weights"], dtype=np.float32), fitted["bias"])
