"""Toxicity scores from a sparse linear model over hashed words.

Words, pairs of neighbouring words and pairs with one word between them are
hashed to ``2**20`` features. Logistic regression learns their weights with
FTRL-proximal: every feature has a learning rate of its own, and an L1 term
keeps the weight of a feature at exactly zero until enough evidence has
gathered. So the model is a short list of weights, small enough to send to
every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.sampling import uniform_sample, fit_on_sample
from marketlake.llm.text import mixed, row_runs, span_hashes, utf8_rows, word_bounds

FEATURE_BITS = 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


@dataclass
class SparseWeights:
    features: np.ndarray
    weights: np.ndarray
    bias: float


def hashed_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the feature of every word, word pair and pair with a gap."""
    starts, ends = word_bounds(_IN_WORD[data], offsets)
    words = span_hashes(_LOWER[data], starts, ends)
    row = np.searchsorted(offsets, starts, "right") - 1
    rows, hashes = [row], [words]
    for gap in (1, 2):
        within = row[gap:] == row[:-gap]
        rows.append(row[gap:][within])
        hashes.append(mixed(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[within])
    return np.concatenate(rows), (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def train_ftrl(
    texts: list[str], labels: list[int], epochs: int = 8, alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0, l2: float = 1.0
) -> SparseWeights:
    """FTRL-proximal over the texts, one at a time, in a fixed random order."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last place is the bias

    def weights(at: np.ndarray) -> np.ndarray:
        own, shrink = z[at], np.where(at == size, 0, l1)
        return np.where(np.abs(own) <= shrink, 0, (np.sign(own) * shrink - own) / ((beta + np.sqrt(n[at])) / alpha + l2))

    rows = []
    for text in texts:
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        rows.append(np.append(np.unique(hashed_ngrams(raw, np.array([0, len(raw)]))[1]), size).astype(np.int32))
    random = np.random.default_rng(11)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    final = weights(np.arange(size + 1))
    used = np.flatnonzero(final[:-1])
    return SparseWeights(used.astype(np.int32), final[used].astype(np.float32), float(final[-1]))


def fit_toxicity(docs: DataFrame, training: DataFrame, sample_rows: int = 20_000) -> SparseWeights | None:
    """Train on the texts of ``docs`` that ``training`` (``doc_id``, ``label``
    0 or 1) names, at most ``sample_rows`` of them."""
    return fit_on_sample(docs, uniform_sample(training, sample_rows), train_ftrl)


def score_toxicity(docs: DataFrame, model: SparseWeights | None, into: str = "toxicity") -> DataFrame:
    """Add the column ``into``: how likely the whole text is toxic, 0 to 1.

    A feature counts once, however often a text repeats it. NULL and empty
    texts get the model's base rate, and 0 if nothing was labelled. All other
    columns and rows are kept.
    """
    if model is None:
        return docs.withColumn(into, F.lit(0.0))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_rows(texts)
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[model.features] = model.weights
        total = np.zeros(len(texts))
        for first, last in row_runs(offsets):
            row, feature = hashed_ngrams(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            used = np.flatnonzero(weights[feature])
            once = np.unique((row[used] << FEATURE_BITS) | feature[used])
            total[first:last] = np.bincount(once >> FEATURE_BITS, weights[once & ((1 << FEATURE_BITS) - 1)], last - first)
        return pa.array(1 / (1 + np.exp(-np.clip(total + model.bias, -35, 35))))

    return docs.withColumn(into, score("text"))
