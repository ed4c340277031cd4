"""Toxicity scores from a linear model over character n-grams.

The model is a logistic regression on which n-grams a text has, each scaled by
its naive Bayes log-count ratio: how much more often toxic texts have it than
others. The scaling lets a few telling n-grams outweigh thousands of common
ones, even with few labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncepair.llm.samples import labelled_sample

LENGTHS = (3, 4, 5, 6)
FEATURES = 3_000
TEXTS_PER_LABEL = 2_000
RIDGE = 0.003
STEPS = 400
# Bits of an n-gram's hash that pick its bucket in a table of those of interest.
_BUCKET_BITS = 22
_BLOCK = 1 << 16

# ASCII letters become small, and other ASCII characters become spaces.
_FOLD = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def ngrams(text: bytes | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the text's distinct n-grams, or of those in a wanted bucket, in order."""
    data = b" " + (text or b"").translate(_FOLD) + b" "
    found = []
    for start in range(0, len(data), _BLOCK):
        codes = np.frombuffer(data[start:start + _BLOCK + max(LENGTHS) - 1], np.uint8).astype(np.uint64)
        hashes = np.zeros(len(codes), np.uint64)
        for n in range(1, min(max(LENGTHS), len(codes)) + 1):
            hashes = hashes[:len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:] + np.uint64(1)
            if n in LENGTHS:
                mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                found.append(mixed if wanted is None else mixed[wanted[_bucket(mixed)]])
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    """A table that says for each bucket whether one of the hashes is in it."""
    table = np.zeros(1 << _BUCKET_BITS, bool)
    table[_bucket(hashes)] = True
    return table


def _surprise(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """Likelihood ratio statistic of n-grams that so many toxic and other texts have."""
    def fit(k, n):
        share = np.clip(k / n, 1e-12, 1 - 1e-12)
        return k * np.log(share) + (n - k) * np.log(1 - share)
    return fit(toxic, n_toxic) + fit(other, n_other) - fit(toxic + other, n_toxic + n_other)


def _strongest(scores: np.ndarray, count: int) -> np.ndarray:
    return np.sort(np.argsort(-scores, kind="stable")[:count])


@dataclass
class ToxicityModel:
    """Sorted n-gram hashes, their weights, and the score of a text with none of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, text: bytes | None, wanted: np.ndarray) -> float:
        found = ngrams(text, wanted)
        total = self.weights[np.isin(self.features, found, assume_unique=True)].sum() + self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(texts: list[bytes], toxic: list[bool], features: int = FEATURES) -> ToxicityModel:
    """Fit the model on labelled texts; with one label only, every text gets the same score."""
    labels = np.array(toxic, bool)
    n_toxic, n_other = int(labels.sum()), int((~labels).sum())
    if not n_toxic or not n_other:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 5.0 if n_toxic else -5.0)
    # Buckets are counted first: counts of all n-grams would not fit in memory.
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for text, label in zip(texts, labels):
        counts[int(label), np.unique(_bucket(ngrams(text)))] += 1
    wanted = np.zeros(1 << _BUCKET_BITS, bool)
    wanted[_strongest(_surprise(counts[1], counts[0], n_toxic, n_other), features)] = True
    found = [ngrams(text, wanted) for text in texts]
    names = np.unique(np.concatenate(found))
    own = np.concatenate([np.searchsorted(names, x) for x in found])
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    has_toxic = np.bincount(own[labels[rows]], minlength=len(names))
    has_other = np.bincount(own[~labels[rows]], minlength=len(names))
    kept = _strongest(_surprise(has_toxic, has_other, n_toxic, n_other), features)
    ratio = (np.log((has_toxic[kept] + 1) / (n_toxic + 2)) - np.log((has_other[kept] + 1) / (n_other + 2)))

    place = np.full(len(names), -1)
    place[kept] = np.arange(len(kept))
    x = np.zeros((len(texts), len(kept) + 1), np.float32)
    there = place[own] >= 0
    x[rows[there], place[own][there]] = ratio[place[own][there]]
    x[:, -1] = 1
    ridge = np.append(np.full(len(kept), RIDGE), 0)
    # Accelerated gradient descent; the step is safe for the largest curvature.
    vector = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        vector = x.T @ (x @ vector)
        vector /= np.linalg.norm(vector)
    curvature = 0.3 * np.linalg.norm(x.T @ (x @ vector)) / len(x) + RIDGE
    weights = ahead = np.zeros(x.shape[1])
    for step in range(STEPS):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead.astype(np.float32), -50, 50))) - labels
        new = ahead - (x.T @ error.astype(np.float32) / len(x) + ridge * ahead) / curvature
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return ToxicityModel(names[kept], weights[:-1] * ratio, float(weights[-1]))


def fit_on(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Fit on at most `per_label` texts of each label.

    `docs` has the columns doc_id and text, `labels` doc_id and label (0 or 1).
    """
    sample = labelled_sample(docs, labels.where("label in (0, 1)"), per_label)
    return fit([text for _, text in sample], [label == 1 for label, _ in sample])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add a column with each text's probability of being toxic, from the whole text.

    A null or empty text gets the score of a text without any telling n-gram.
    """
    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        wanted = _buckets(model.features)
        for texts in batches:
            yield pa.array([model.probability(t.as_py(), wanted) for t in texts], pa.float64())

    return docs.withColumn(name, probability(F.col(text).cast("binary")))
