"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function turns the shingles of a text into a set of numbers, and the
``k`` smallest are its sketch. The smallest ``k`` of two sketches together are
a random sample of both texts' shingles; the share that both sketches hold
estimates the similarity of the texts.

Inverted lists, from retained numbers to the texts that hold them, bring
similar texts together. A list for a single number would hold every text that
quotes some common phrase. So a list stands for three numbers: a sketch is
dealt into classes by its numbers' last bits, the smallest of each class is
kept, and each text is filed under fixed triples of classes. Two texts of 0.8
similarity share a list but for a probability of about one in a million.

A large group of similar texts shares many long lists. Each list is therefore
replaced by its first text: every text is compared with the first text of each
of its lists, which already joins most groups. Only where a group falls apart
are the texts left out compared with the rest of it, in blocks of bounded size.
The estimate only rules pairs out. Each link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.graph import connected_components
from marketlake.llm.storage import stored
from marketlake.llm.text import mixed, row_runs, span_hashes, utf8_rows, word_bounds

_WORD_BYTE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_FACTOR, _NO_WORD = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The ascending distinct shingle hashes of each text, one text after the
    other, and the offsets of the texts in them.

    A-Z count as lower case. A text of fewer ``words`` is one shingle, one
    without any has none.
    """
    data, offsets = utf8_rows(texts)
    found, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, last in row_runs(offsets):
        part, ends = _LOWER[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
        starts, stops = word_bounds(_WORD_BYTE[part], ends)
        row = np.searchsorted(ends, starts, "right") - 1
        hashes, rows = np.append(span_hashes(part, starts, stops), np.zeros(words, np.uint64)), np.append(row, np.full(words, -1))
        n = len(row)
        total = np.zeros(n, np.uint64)
        for i in range(words):
            total = total * _FACTOR + np.where(rows[i : i + n] == row, hashes[i : i + n], _NO_WORD)
        whole = rows[words - 1 : words - 1 + n] == row
        opens = np.append(True, row[1:] != row[:-1])[:n]
        shingle, row = mixed(total)[whole | opens].view(np.int64), row[whole | opens]
        order = np.lexsort((shingle, row))
        shingle, row = shingle[order], row[order]
        new = np.append(True, (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1]))[: len(row)]
        found.append(shingle[new])
        sizes.append(np.bincount(row[new], minlength=last - first))
    return np.concatenate(found), np.append(0, np.cumsum(np.concatenate(sizes)))


def least_overlap(k: int, similarity: float, missed: float = 1e-7) -> int:
    """How many of a sample of ``k`` shingles two texts of this similarity share
    at least, but for a probability of ``missed``."""
    below, least = 0.0, 0
    while (below := below + comb(k, least) * similarity**least * (1 - similarity) ** (k - least)) < missed:
        least += 1
    return least


def inverted_lists(sketches: pa.ListArray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the sketches and the lists each is filed under.

    The smallest number of each class changes only if one of few shingles
    does. A triple of classes without any number gives no list.
    """
    row = np.repeat(np.arange(len(sketches)), sketches.value_lengths().to_numpy())
    values = sketches.flatten().to_numpy().view(np.uint64)
    place, first = np.unique(row * classes + (values % np.uint64(classes)).astype(np.int64), return_index=True)
    smallest = np.zeros(len(sketches) * classes, np.uint64)
    smallest[place] = values[first]
    smallest = smallest.reshape(-1, classes)
    second, third = np.roll(smallest, -1, axis=1), np.roll(smallest, -5, axis=1)
    lists = mixed(mixed(mixed(smallest + np.arange(classes, dtype=np.uint64)) + second) + third)
    row, column = np.nonzero(smallest | second | third)
    return row, lists[row, column].view(np.int64)


def _shared(apart: np.ndarray, others: np.ndarray, group: np.ndarray, size: np.ndarray, values: np.ndarray, offsets: np.ndarray, percent: int):
    """For each set of ``apart``: the ``others`` of other groups and of similar
    ``size``, and how many values they share with it."""
    others = others[np.argsort(size[others], kind="stable")]
    codes = np.unique(values, return_inverse=True)[1]
    right = np.concatenate([codes[offsets[i] : offsets[i + 1]] for i in others])
    starts = np.append(0, np.cumsum(np.diff(offsets)[others]))
    held = np.zeros(len(codes), bool)
    for x in apart:
        first = np.searchsorted(size[others], -(-percent * size[x] // 100))
        last = np.searchsorted(size[others], 100 * size[x] // percent, "right")
        near = others[first:last]
        if (group[near] == group[x]).all():
            continue
        own = codes[offsets[x] : offsets[x + 1]]
        held[own] = True
        shared = np.add.reduceat(held[right[starts[first] : starts[last]]], starts[first:last] - starts[first], dtype=np.int64)
        held[own] = False
        other = group[near] != group[x]
        yield x, near[other], shared[other]


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, k: int = 64, block_shingles: int = 2_000_000
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents are linked if the distinct shingles that both hold are at
    least ``percent`` percent of those that either holds. ``component_id`` is
    the smallest ``doc_id`` reachable over links, and ``kept`` marks that
    document. NULL and empty texts have no shingles and no links. A row with a
    NULL ``doc_id`` gets the component of the documents with the same shingles,
    or NULL, and links nothing itself. Repeated rows are kept. Other columns
    are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    least = least_overlap(k, percent / 100)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = shingle_sets(batch.column(1), shingle_words)
            size = np.diff(offsets)
            sums = np.append(np.uint64(0), np.cumsum(mixed(values.view(np.uint64))))
            marks = np.append(np.uint64(0), np.bitwise_xor.accumulate(values.view(np.uint64)))
            inside = np.arange(len(values)) - np.repeat(offsets[:-1], size) < k
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.minimum(size, k))).astype(np.int32), values[inside])
            digests = [(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64), (marks[offsets[1:]] ^ marks[offsets[:-1]]).view(np.int64)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), *map(pa.array, digests), lists], ["doc_id", "n", "d1", "d2", "sketch"])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, lists = inverted_lists(batch.column(2), k // 2)
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in batch.columns[:2]), pa.array(lists)], ["node", "n", "list"])

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = shingle_sets(batch.column(1), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets.astype(np.int32), values)], ["node", "shingles"])

    def opened(table: pa.Table, lists: str) -> tuple:
        held, apart = table[lists].combine_chunks(), table["apart"].to_numpy()
        group = np.unique(table["component"].to_pylist(), return_inverse=True)[1]
        offsets = np.append(0, np.cumsum(held.value_lengths().to_numpy()))
        return np.flatnonzero(apart), np.flatnonzero(~apart), group, table["n"].to_numpy(), held.flatten().to_numpy(), offsets, percent

    def likely_in_block(table: pa.Table) -> pa.Table:
        """Rows whose sketch has enough in common with one of another group."""
        size, likely = table["n"].to_numpy(), np.zeros(len(table), bool)
        for x, near, shared in _shared(*opened(table, "sketch")):
            most = np.maximum(size[near], size[x])
            found = near[shared >= np.where(most <= k, -(-percent * most // 100), least)]
            likely[found] = True
            likely[x] |= len(found) > 0
        return table.filter(pa.array(likely)).select(["lead", "node"])

    def link_block(table: pa.Table) -> pa.Table:
        """One link for each two groups that some link joins."""
        parts = opened(table, "shingles")
        group, size, links = parts[2], parts[3], []
        for x, near, shared in _shared(*parts):
            for y in near[100 * shared >= percent * (size[near] + size[x] - shared)]:
                if group[y] != group[x]:
                    links.append((x, y))
                    group[group == group[y]] = group[x]
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": table["node"].take(pa.array(ends[:, 0])), "b": table["node"].take(pa.array(ends[:, 1]))})

    def shingles_of(nodes: DataFrame) -> DataFrame:
        wanted = stored(nodes.distinct().withColumnRenamed("node", "doc_id"))
        return stored(texts.join(wanted, "doc_id", "left_semi").mapInArrow(full_sets, f"node {kind}, shingles array<long>"))

    def in_blocks(rows: DataFrame, size: Column) -> DataFrame:
        """The groups of more than one component, each text outside the largest
        one facing all others in blocks ``i`` and ``j`` of bounded size."""
        parts = rows.groupBy("lead", "component").agg(F.count("*").alias("texts"), F.sum(size).alias("size"))
        split = parts.groupBy("lead").agg(F.max_by("component", F.struct("texts", "component")).alias("main"), F.count("*").alias("parts"), F.sum("texts").alias("texts"), F.sum("size").alias("size"))
        split = split.where("parts > 1 and texts > 2")  # two texts alone have been compared
        split = split.select("lead", "main", F.ceil(F.col("size") / block_shingles).cast("int").alias("blocks"))
        rows = rows.join(split, "lead").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        rows = rows.withColumn("all", F.sequence(F.lit(0), F.col("blocks") - 1))
        columns = ["lead", "node", "n", "component"]
        left = rows.where("component <> main").select(*columns, F.lit(True).alias("apart"), F.col("own").alias("i"), F.explode("all").alias("j"))
        return left.union(rows.select(*columns, F.lit(False), F.explode("all"), "own"))

    texts = docs.select("doc_id", "text")
    marked = stored(texts.mapInArrow(sketch, f"doc_id {kind}, n long, d1 long, d2 long, sketch array<long>"))
    same = ["n", "d1", "d2"]
    distinct = marked.where("n > 0 and doc_id is not null").groupBy(*same).agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
    distinct = stored(distinct.select(*same, F.col("first.doc_id").alias("node"), "first.sketch"))

    # Every text against the first one of each of its inverted lists.
    filed = stored(distinct.select("node", "n", "sketch").mapInArrow(file, f"node {kind}, n long, list long"))
    leads = filed.groupBy("list").agg(F.min("node").alias("lead"), F.count("*").alias("texts")).where("texts > 1")
    groups = stored(filed.join(leads, "list").where("node <> lead").select("lead", "node", "n").distinct())

    sketches = distinct.select("node", "sketch")
    pairs = groups.join(sketches, "node").join(sketches.selectExpr("node as lead", "sketch as other"), "lead")
    sample = F.slice(F.array_sort(F.array_union("sketch", "other")), 1, k)
    in_both = F.size(F.array_intersect(F.array_intersect("sketch", "other"), sample))
    likely = stored(pairs.where((in_both >= least) | (F.size(sample) < k)).select("lead", "node"))
    sets = shingles_of(likely.select("node").union(likely.select("lead")))
    pairs = likely.join(sets, "node").join(sets.selectExpr("node as lead", "shingles as others"), "lead")
    overlap = F.size(F.array_intersect("shingles", "others"))
    similar = 100 * overlap >= percent * (F.size("shingles") + F.size("others") - overlap)
    joined = stored(connected_components(pairs.where(similar).select("node", "lead")))

    # What is left of groups that fall apart, against the rest of the group:
    # first by sketches, then the likely ones by their full sets.
    members = groups.union(groups.select("lead", F.col("lead").alias("node")).distinct().join(distinct.select("node", "n"), "node").select("lead", "node", "n"))
    placed = stored(members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    rest = in_blocks(placed, F.least("n", F.lit(k))).join(sketches, "node")
    likely = stored(rest.groupBy("lead", "i", "j").applyInArrow(likely_in_block, f"lead {kind}, node {kind}").distinct())
    rest = in_blocks(placed.join(likely, ["lead", "node"], "left_semi"), F.col("n")).join(shingles_of(likely.select("node")), "node")
    more = rest.groupBy("lead", "i", "j").applyInArrow(link_block, f"a {kind}, b {kind}")

    components = connected_components(joined.selectExpr("node as a", "component as b").union(more))
    known = distinct.join(components, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    found = marked.join(stored(known), same, "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
