"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a fixed-length window;
each filter's strongest response feeds a softmax over the languages. The
network is trained with numpy in one task, on a bounded sample. A document
is cut into windows, all of them are scored in batches, and their outputs
are averaged by length.

A filter of width 2k is a sum over k byte pairs, so scoring looks up each
byte pair once in a table of 65,536 rows and adds shifted slices.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.memory import release_unused
from marketlake.llm.sampling import balanced_sample, fit_on_sample, fold
from marketlake.llm.text import row_runs, utf8_rows

WIDTHS = (2, 4, 6)
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``filters[k]``: width x 256 x filters; ``dense``: features x languages."""

    languages: list[str]
    window: int
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def pair_table(self) -> np.ndarray:
        """What each byte pair adds to each filter, at each even place in the filter."""
        parts = [(f[j][:, None, :] + f[j + 1][None, :, :]).reshape(65536, -1) for f in self.filters for j in range(0, len(f), 2)]
        return np.ascontiguousarray(np.concatenate(parts, axis=1), np.float32)

    def logits(self, windows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Language logits of windows of bytes (one row each)."""
        pairs = table[(windows[:, :-1].astype(np.int32) << 8) | windows[:, 1:]]
        pooled, at, count = [], 0, self.filters[0].shape[2]
        for width in WIDTHS:
            places = self.window - width + 1
            total = pairs[:, :places, at : at + count]
            for j in range(2, width, 2):
                at += count
                total = total + pairs[:, j : j + places, at : at + count]
            at += count
            pooled.append(total.max(axis=1))
        return np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0) @ self.dense + self.dense_bias


def cut_windows(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All rows as zero-padded windows of ``size`` bytes, with each window's row
    and number of bytes. An empty row has none."""
    lengths = np.diff(offsets)
    number = -(-lengths // size)
    row = np.repeat(np.arange(len(lengths)), number)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    start = offsets[:-1][row] + nth * size
    filled = np.minimum(size, offsets[1:][row] - start)
    at = start[:, None] + np.arange(size)
    inside = np.arange(size) < filled[:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)] if len(data) else 0, 0).astype(np.uint8), row, filled


def spread_windows(row: np.ndarray, count: int) -> np.ndarray:
    """Which windows to take so that each row has up to ``count``, evenly spread over it."""
    nth = np.arange(len(row)) - np.searchsorted(row, row)
    total = np.bincount(row)[row] if len(row) else row
    # The row in ``count`` equal parts: the middle window of each.
    part = nth * count // np.maximum(total, 1)
    begin, end = -(-part * total // count), -(-(part + 1) * total // count)
    return (total <= count) | (nth == (begin + end - 1) // 2)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(
    texts: list[str],
    labels: list[str],
    window: int = 256,
    filters: int = 8,
    epochs: int = 6,
    batch: int = 64,
    rate: float = 0.01,
    windows_per_text: int = 4,
) -> ByteNetwork:
    """Fit the network with Adam on up to ``windows_per_text`` windows of each
    text, spread evenly from its start to its end."""
    random, languages = np.random.default_rng(7), sorted(set(labels))
    raw = [t.encode("utf-8", "replace") for t in texts]
    data, row, _ = cut_windows(np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(r) for r in raw])), window)
    few = spread_windows(row, windows_per_text)
    data, target = data[few], np.searchsorted(languages, np.array(labels))[row[few]]

    shapes = [(w, 256, filters) for w in WIDTHS] + [(len(WIDTHS) * filters,), (len(WIDTHS) * filters, len(languages)), (len(languages),)]
    values = [random.normal(0, 0.1, s).astype(np.float32) if len(s) > 1 else np.zeros(s, np.float32) for s in shapes]
    first_moment, second_moment = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(data))
        for i in range(0, len(order), batch):
            x, y = data[order[i : i + batch]], target[order[i : i + batch]]
            n, pooled, strongest = len(x), [], []
            for f in values[:3]:
                places = window - len(f) + 1
                response = sum(f[j][x[:, j : j + places]] for j in range(len(f)))
                best = response.argmax(axis=1)
                strongest.append(best)
                pooled.append(np.take_along_axis(response, best[:, None, :], 1)[:, 0])
            features = np.concatenate(pooled, axis=1) + values[3]
            hidden = np.maximum(features, 0)
            error = _softmax(hidden @ values[4] + values[5])
            error[np.arange(n), y] -= 1
            error /= n
            back = (error @ values[4].T) * (features > 0)
            slopes = [np.zeros_like(f) for f in values[:3]] + [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for k, (f, best) in enumerate(zip(values[:3], strongest)):
                own = back[:, k * filters : (k + 1) * filters]
                for j in range(len(f)):
                    np.add.at(slopes[k][j], (x[np.arange(n)[:, None], best + j], np.arange(filters)), own)
            step += 1
            for v, g, m, s in zip(values, slopes, first_moment, second_moment):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, window, values[:3], values[3], values[4], values[5])


def fit_language_network(
    docs: DataFrame, training: DataFrame, per_language: int = 1000, sample_rows: int = 20_000, windows_per_text: int = 4
) -> ByteNetwork | None:
    """Train on the texts of ``docs`` that ``training`` (``doc_id``, ``label``)
    names: at most ``per_language`` of each language and ``sample_rows`` in all,
    with ``windows_per_text`` windows from places all over each text."""
    fit = partial(train_network, windows_per_text=windows_per_text)
    return fit_on_sample(docs, balanced_sample(training, per_language, sample_rows), fit)


def predict_language(docs: DataFrame, network: ByteNetwork | None, into: str = "language") -> DataFrame:
    """Add the struct column ``into``: the ``lang`` of the whole text and its ``score``.

    ``lang`` is ``und``, with a score of 0, if the text is NULL or has no
    letter, or if there is no network because nothing was labelled. All other
    columns and rows are kept as they are.
    """

    def score(texts: pa.Array) -> pa.Array:
        release_unused()
        data, offsets = utf8_rows(texts)
        best, scores = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        table = tables[0] if tables else tables.append(network.pair_table()) or tables[0]
        for first, last in row_runs(offsets, 1 << 20):
            total = np.zeros((last - first, len(network.languages)))
            for at in range(int(offsets[first]), max(int(offsets[last]), 1), 1 << 24) if last - first == 1 else [int(offsets[first])]:
                # A single very long text goes in slices, so that memory stays bounded.
                end = min(at + (1 << 24), int(offsets[last])) if last - first == 1 else int(offsets[last])
                bounds = np.array([0, end - at]) if last - first == 1 else offsets[first : last + 1] - at
                windows, row, filled = cut_windows(data[at:end], bounds, network.window)
                for i in range(0, len(windows), 64):
                    out = network.logits(windows[i : i + 64], table) * filled[i : i + 64, None]
                    np.add.at(total, row[i : i + 64], out)
            chance = _softmax(total / np.maximum(np.diff(offsets[first : last + 1]), 1)[:, None])
            best[first:last], scores[first:last] = chance.argmax(axis=1), chance.max(axis=1)
        return pa.StructArray.from_arrays([pa.array(network.languages).take(pa.array(best)), pa.array(scores)], ["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return docs.withColumn(into, nothing)
    tables: list[np.ndarray] = []
    found = F.arrow_udf(score, "struct<lang: string, score: double>").asNondeterministic()(docs["text"])
    has_letter = F.coalesce(F.regexp_like(docs["text"], F.lit(r"\p{L}")), F.lit(False))
    scored = docs.select(*docs.columns, has_letter.alias("has a letter"), found.alias("language found"))
    return scored.select(*docs.columns, F.when(F.col("has a letter"), F.col("language found")).otherwise(nothing).alias(into))
