"""Near-duplicate groups against the full sets of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.llm.shingle_sketches import least_overlap, near_duplicates


def all_pairs(rows: list[tuple[int | None, str | None]], words: int, percent: int) -> Counter:
    def shingles(text: str | None) -> frozenset:
        found = (text or "").encode().lower().split()
        return frozenset(zip(*(found[i:] for i in range(words)))) or frozenset([tuple(found)] if found else [])

    sets = [(i, shingles(t)) for i, t in rows]
    group = {s: s for _, s in sets}

    def top(s: frozenset) -> frozenset:
        while group[s] != s:
            s = group[s]
        return s

    known = list({s for i, s in sets if i is not None and s})
    for n, a in enumerate(known):
        for b in known[:n]:
            if 100 * len(a & b) >= percent * len(a | b):
                group[top(a)] = top(b)
    first = {}
    for i, s in sets:
        if i is not None and s:
            first[top(s)] = min(i, first.get(top(s), i))
    return Counter((i, len(s), c := first.get(top(s), i) if s else i, i is not None and i == c) for i, s in sets)


@pytest.mark.parametrize("options", [{"words": 2}, {"words": 5}, {"words": 2, "k": 128}, {"words": 2, "block_shingles": 900}])
def test_groups_equal_all_pairs(spark, odd_docs, prose, options):
    # Copies of one text with ever more changed words, so that links are chains
    # and many pairs lie close to the threshold.
    source, base, rows = random.Random(9), prose(120, 50).split(), []
    for i in range(150):
        text = list(base)
        for _ in range(source.randint(0, 16)):
            text[source.randrange(len(text))] = f"w{source.randrange(40)}"
        rows.append((300 + i, " ".join(text)))
    rows += [(500 + i, "the same opening words stand here " + prose(60, 700 + i)) for i in range(80)]
    rows += [(600, "A b c d E"), (601, "a B c d e f"), (602, "one"), (603, "ONE"), (604, "a b"), (605, "b a"), (606, " \t\n")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    words, settings = options["words"], {k: v for k, v in options.items() if k != "words"}
    found = near_duplicates(docs.withColumn("n", F.lit("x")), shingle_words=words, **settings).collect()
    assert Counter(map(tuple, found)) == all_pairs([tuple(r) for r in docs.collect()], words, 80)


def test_no_documents_have_no_groups(spark, no_docs):
    assert near_duplicates(no_docs).count() == 0
    empty = spark.createDataFrame([(1, None), (2, ""), (None, "a b c")], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(empty).collect()} == {(1, 0, 1, True), (2, 0, 2, True), (None, 1, None, False)}


def test_a_sample_rarely_misses_a_link():
    assert least_overlap(64, 0.8) == 33 and least_overlap(64, 1.0) == 64
