"""Small document tables, with the odd rows every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def prose():
    """Invented words in a fixed random order."""
    source = random.Random(3)
    words = ["".join(source.choice("aeioustrnlm") for _ in range(source.randint(2, 9))) for _ in range(300)]
    return lambda n, seed: " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """NULLs in every column, empty and long texts, copies, repeated rows and
    a clashing column name. The texts are made up for the tests."""
    rows = [(i, prose(60 + i, i), "en" if i % 2 else "de", f"s{i % 3}", i) for i in range(40)]
    rows += [(50, None, "en", "s1", 0), (51, "", "en", "s1", 0), (None, prose(80, 7), None, None, None)]
    rows += [(52, prose(30_000, 8), "en", None, 1), (53, rows[5][1], None, "s2", 1), (54, rows[5][1] + " end", "en", "s2", 1)]
    rows += [(55, "?! 12", "en", "s1", 5), (56, "a", "en", "s1", 1), rows[3], (57, "x" * 500 + " émigré – 日本", "de", "s0", 9)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS shard", "1 AS `row`").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
