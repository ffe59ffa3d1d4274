"""Stretches of a text that repeat themselves with a fixed period of words.

Where words repeat with period p, the text matches itself shifted by p. A run
of at least two periods matches over p words or more, so a gram of that
guaranteed length occurs at both ends of the shift. Grams are indexed for
bands of periods, each twice as long as the one before, and pairs of
occurrences of one gram inside a document are seeds on the diagonal of their
distance, the lag.

Each diagonal is extended once per stretch. A seed is already covered by an
earlier extension on its lag exactly if the words before both places are equal
too, so the furthest covered place of a lag needs no table lookup per seed:
occurrences are filed by the word before them, and covered ones are passed
over in one step. This leaves few seeds even in a text that repeats a single
word.

Whole batches of documents are searched at once. Grams are named by sorting
pairs of shorter grams' names, so equal names mean equal words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.encoding import text_runs


def _named(keys: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places the number of its key, or -1 if the key occurs once."""
    names = np.full(size, -1, np.int64)
    order = np.argsort(keys)
    sorted_keys = keys[order]
    first = np.append(True, sorted_keys[1:] != sorted_keys[:-1])[: len(keys)]
    number = np.cumsum(first) - 1
    repeated = np.bincount(number)[number] > 1 if len(keys) else first
    names[places[order[repeated]]] = number[repeated]
    return names


def _joined(names: np.ndarray, shift: int) -> np.ndarray:
    """Names of the grams made of one at each place and one ``shift`` words on."""
    places = np.flatnonzero(names[: max(0, len(names) - shift)] >= 0)
    places = places[names[places + shift] >= 0]
    return _named(names[places] * (names.max(initial=0) + 1) + names[places + shift], places, len(names))


def _seeds(names: np.ndarray, before: np.ndarray, lags: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places of one gram, their distance within ``lags``, that no
    extension from further left covers."""
    place = np.flatnonzero(names >= 0)
    place = place[np.argsort(names[place], kind="stable")]
    name, word = names[place], before[place]
    order = name * (len(names) + lags[1] + 1) + place
    cut = np.flatnonzero((name[1:] != name[:-1]) | (word[1:] != word[:-1])) + 1
    cut = np.append(cut, len(place))
    span_end = cut[np.searchsorted(cut, np.arange(len(place)), "right")] if len(place) else cut[:0]
    at = np.searchsorted(order, order + lags[0])
    end = np.searchsorted(order, order + lags[1])
    left, found = np.arange(len(place)), []
    while len(left):
        open_ = at < end
        left, at, end = left[open_], at[open_], end[open_]
        stop = np.minimum(span_end[at], end)
        new = word[at] != word[left]
        count = (stop - at)[new]
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        found.append((place[np.repeat(left[new], count)], place[np.repeat(at[new], count) + offset]))
        at = stop
    return tuple(np.concatenate([f[i] for f in found]) if found else place[:0] for i in (0, 1))


def find_runs(words: np.ndarray, min_length: int = 12) -> np.ndarray:
    """Rows of ``start``, ``length`` and smallest ``period``, by start, then period.

    A run is a stretch of at least ``min_length`` words and two periods that
    no neighbouring word extends with the same period. ``words`` holds a number
    for each word.
    """
    size, gram = len(words), (min_length + 1) // 2
    levels = [(1, _named(words, np.arange(size), size))]
    while levels[-1][0] * 2 <= gram:
        levels.append((levels[-1][0] * 2, _joined(levels[-1][1], levels[-1][0])))
    if levels[-1][0] < gram:
        levels.append((gram, _joined(levels[-1][1], gram - levels[-1][0])))
    before = np.append(-1, words[:-1])[:size]
    starts, others, low = [], [], 1
    while (levels[-1][1] >= 0).any():
        gram = levels[-1][0]
        start, other = _seeds(levels[-1][1], before, (low, 2 * gram))
        starts.append(start)
        others.append(other)
        levels.append((2 * gram, _joined(levels[-1][1], gram)))
        low = 2 * gram
    if not starts:
        return np.zeros((0, 3), np.int64)
    start, other = np.concatenate(starts), np.concatenate(others)
    matched = np.zeros(len(start), np.int64)
    for gram, names in reversed(levels):
        a, b = start + matched, other + matched
        inside = b < size
        name = np.where(inside, names[np.minimum(a, size - 1)], -1)
        matched += gram * ((name >= 0) & (name == names[np.minimum(b, size - 1)]))
    period = other - start
    whole = matched >= np.maximum(min_length - period, period)
    runs = np.stack([start, matched + period, period], axis=1)[whole]
    # A multiple of the smallest period gives the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.append(False, (runs[1:, :2] == runs[:-1, :2]).all(axis=1))[: len(runs)]
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every document.

    Words are separated by ASCII white space and numbered from 0. ``runs`` lists
    ``start``, ``length`` and ``period`` of every run (see ``find_runs``), by
    start, then period. ``collapsed`` is the text without the repetitions: of
    each run the words after its first period go, unless no run holds them, and
    the others are joined by one space. A NULL or empty text has no words, no
    runs and an empty collapsed text. Every row gives one row, also repeated
    ones and those with a NULL ``doc_id``. Other columns are not read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_runs(batch.column(1).cast(pa.binary()).to_pylist()):
                split = [t.split() if t else [] for t in texts]
                yield result(batch.column(0).slice(done, len(texts)), split)
                done += len(texts)

    def result(ids: pa.Array, split: list[list[bytes]]) -> pa.RecordBatch:
        offsets = np.cumsum([0, *map(len, split)])
        coded = pa.array(chain.from_iterable(split), pa.large_binary()).dictionary_encode()
        # A word counts as another one in each document, so no run crosses two.
        doc = np.repeat(np.arange(len(split)), np.diff(offsets))
        runs = find_runs(coded.indices.to_numpy() + doc * len(coded.dictionary), min_length)
        steps = np.zeros(offsets[-1] + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        kept = (np.cumsum(steps) == 0).tolist()
        in_doc = np.searchsorted(runs[:, 0], offsets)
        texts = []
        for words, a, b, first, last in zip(split, offsets, offsets[1:], in_doc, in_doc[1:]):
            texts.append(b" ".join(words if first == last else compress(words, kept[a:b])))
        starts = runs[:, 0] - offsets[np.searchsorted(offsets, runs[:, 0], "right") - 1]
        fields = pa.StructArray.from_arrays([pa.array(c) for c in (starts, runs[:, 1], runs[:, 2])], ["start", "length", "period"])
        columns = [
            ids,
            pa.array(np.diff(offsets)),
            pa.ListArray.from_arrays(pa.array(in_doc.astype(np.int32)), fields),
            pa.array(texts, pa.binary()).cast(pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    runs_type = "array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, n_words long, runs {runs_type}, collapsed string")
