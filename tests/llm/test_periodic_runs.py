"""Periodic runs against a search of every lag."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from marketlake.llm.periodic_runs import find_runs, periodic_runs


def all_lags(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - lag + 1):
            if i == len(words) - lag or words[i] != words[i + lag]:
                if i - start + lag >= max(min_length, 2 * lag):
                    found.setdefault((start, i - start + lag), lag)
                start = i + 1
    return sorted(((s, n, lag) for (s, n), lag in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_every_lag():
    source = random.Random(5)
    for case in range(400):
        words = [source.randrange(source.choice([1, 2, 3, 30])) for _ in range(source.randint(0, 130))]
        for _ in range(case % 4):
            start, period = source.randrange(100), source.randint(1, 25)
            for i in range(start + period, min(len(words), start + 4 * period)):
                words[i] = words[i - period]
        least = source.choice([12, 12, 5, 2])
        assert [tuple(r) for r in find_runs(np.array(words, np.int64), least).tolist()] == all_lags(words, least)


def test_highly_repetitive_words():
    fibonacci = "0"
    previous = "1"
    while len(fibonacci) < 1500:
        previous, fibonacci = fibonacci, fibonacci + previous
    for words in (fibonacci, "".join(str(i.bit_count() % 2) for i in range(1500))):
        assert [tuple(r) for r in find_runs(np.array(list(words), np.int64)).tolist()] == all_lags(list(words))
    assert find_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]


def test_runs_and_collapsed_texts_of_documents(spark, odd_docs, no_docs, prose):
    # Texts made up for the test: the same words over and over.
    rows = [(200, "spam " * 40_000), (201, prose(7, 1) + " " + (prose(9, 2) + "\n") * 4), (202, "a b \t\x0b" * 12), (203, "a b c " * 3)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")).selectExpr("*", "1 AS runs")
    expected = []
    for r in docs.collect():
        words = (r.text or "").encode().split()
        runs = {40_000: [(0, 40_000, 1)], 30_000: []}.get(len(words)) if len(words) > 2_000 else all_lags(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        expected.append((r.doc_id, len(words), str(runs), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    found = [(r.doc_id, r.n_words, str([tuple(x) for x in r.runs]), r.collapsed) for r in periodic_runs(docs).collect()]
    assert Counter(found) == Counter(expected)
    assert dict((r[0], r[3]) for r in found)[201] == prose(7, 1) + " " + prose(9, 2)
    assert periodic_runs(no_docs).count() == 0
