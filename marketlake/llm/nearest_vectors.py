"""Nearest vectors by cosine, through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under a
leaf. A query walks the tree best bin first: a priority queue holds the
branches seen so far, and the most promising one is opened next, until
enough leaves are visited. How many are enough is measured on the sample,
for a wanted recall. So is the size of the leaves: many small ones if the
vectors form clusters, few large ones if not, as small ones would then be
opened in great number and save nothing.

Equal vectors are filed once, with the few smallest ids that a result can
name. Leaves are split into parts of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.sampling import hash_place, share_for
from marketlake.llm.storage import stored


@dataclass
class VectorTree:
    """``centres`` of all nodes; ``children`` of the inner ones, root first; a
    node without children is a leaf. ``visits``: leaves to open for a query."""

    centres: np.ndarray
    children: list[list[int]]
    visits: int = 1

    def share_visited(self) -> float:
        """About how much of all rows a query is compared with."""
        return min(1.0, self.visits / sum(not own for own in self.children))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector is filed under: the nearest child at each step."""
        node = np.zeros(len(vectors), np.int64)
        for parent, own in enumerate(self.children):
            here = np.flatnonzero(node == parent) if own else []
            if len(here):
                node[here] = np.array(own)[(vectors[here] @ self.centres[own].T).argmax(axis=1)]
        return node

    def best_leaves(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        nearness = self.centres @ query
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (-nearness[child], child))


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    vectors = vectors / largest
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def fit_tree(sample: np.ndarray, k: int, recall: float, few_leaves: int = 30, leaf_rows: int = 100) -> VectorTree:
    """The tree with leaves of ``leaf_rows`` if its visits cover at most half
    the rows that those of a tree with some ``few_leaves`` do, else the latter."""
    coarse = _split_sample(sample, k, recall, max(leaf_rows, len(sample) // few_leaves))
    fine = _split_sample(sample, k, recall, leaf_rows)
    return fine if fine.share_visited() <= coarse.share_visited() / 2 else coarse


def _split_sample(sample: np.ndarray, k: int, recall: float, leaf_rows: int, branches: int = 8) -> VectorTree:
    """Split the unit vectors of the sample again and again, then measure how
    many leaves hold ``recall`` of the ``k`` nearest of some of them."""
    random = np.random.default_rng(5)
    centres, children, todo = [np.zeros(sample.shape[1])], [[]], [(0, np.arange(len(sample)))]
    for node, rows in todo:
        if len(rows) <= leaf_rows:
            continue
        own = sample[rows]
        middle = own[random.choice(len(own), branches, replace=False)]
        for _ in range(10):
            nearest = (own @ middle.T).argmax(axis=1)
            sums = np.stack([own[nearest == j].sum(axis=0) for j in range(branches)])
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            middle = np.where(size > 0, sums / np.maximum(size, 1e-300), middle)
        nearest = (own @ middle.T).argmax(axis=1)
        if len(np.unique(nearest)) < 2:
            continue
        for j in np.unique(nearest):
            children[node].append(len(centres))
            todo.append((len(centres), rows[nearest == j]))
            centres.append(middle[j])
            children.append([])
    tree = VectorTree(np.array(centres), children)
    leaf, needed = tree.leaves_of(sample), []
    for i in random.choice(len(sample), min(len(sample), 300), replace=False):
        nearness = sample @ sample[i]
        nearness[i] = -2
        order = {node: place for place, node in enumerate(tree.best_leaves(sample[i]))}
        needed += [order[leaf[j]] + 1 for j in np.argsort(-nearness)[: min(k, len(sample) - 1)]]
    tree.visits = int(np.quantile(needed, recall, method="higher")) if needed else 1
    return tree


def nearest_vectors(
    vectors: DataFrame, is_query: str, k: int = 5, recall: float = 0.97, sample_rows: int = 20_000, part_rows: int = 20_000
) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, nearest first.

    ``vectors`` has ``vec_id`` and ``embedding``; rows that fulfil ``is_query``
    (SQL over ``vec_id``) are queries, and all other rows are candidates for
    each. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` in
    double precision; ties go to the smaller id.

    Vectors that are NULL or zero, hold a NULL, NaN or infinite component, or
    are not as long as most, take no part; nor do NULL ids. Rows that repeat
    an id and vector count once. Other columns are not read.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(F.col("vec_id").isNotNull() & sound).distinct()
    size = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], result)
    usable = stored(usable.where(F.size("embedding") == size["size"]))
    # Tasks pass on their own first rows only, so a very common vector is no burden.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    few = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    distinct = stored(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))

    place = hash_place(F.col("embedding"))
    near = distinct.where(place <= share_for(sample_rows, max(1, distinct.count())))
    sample = near.orderBy(place, "ids").limit(sample_rows).select("embedding").toPandas()["embedding"]
    tree = fit_tree(_unit(np.stack(sample.to_list())), k, recall)

    def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size["size"])

    @F.arrow_udf("int")
    def leaf_of(embedding: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_unit(matrix(embedding))).astype(np.int32))

    filed = stored(distinct.select("embedding", "ids", leaf_of("embedding").alias("leaf")))
    rows_in = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}
    parts = {leaf: -(-n // part_rows) for leaf, n in rows_in.items()}

    @F.arrow_udf("array<struct<leaf: int, part: int>>")
    def leaves_to_visit(embedding: pa.Array) -> pa.Array:
        found = []
        for query in _unit(matrix(embedding)):
            visited, rows, own = 0, 0, []
            for leaf in tree.best_leaves(query):
                if visited >= tree.visits and rows > k:
                    break
                visited, rows = visited + 1, rows + rows_in.get(leaf, 0)
                own += [{"leaf": leaf, "part": p} for p in range(parts.get(leaf, 0))]
            found.append(own)
        return pa.array(found, pa.list_(pa.struct([("leaf", pa.int32()), ("part", pa.int32())])))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The k nearest rows of one part of a leaf, for each query that visits it."""
        out = [pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], ["query_id", "vec_id", "score"])]
        if not queries.num_rows or not rows.num_rows:
            return out[0]
        candidates, ids = matrix(rows["embedding"]), rows["ids"].combine_chunks()
        units, lengths = _unit(candidates), np.sqrt((candidates * candidates).sum(axis=1))
        id_ends, id_values = np.cumsum(ids.value_lengths().to_numpy()), ids.flatten().to_numpy()
        for first in range(0, queries.num_rows, 200):
            own = queries.slice(first, 200)
            query, query_ids = matrix(own["embedding"]), own["query_id"].to_numpy()
            near = _unit(query) @ units.T
            place = max(0, len(units) - k - 1)
            q, row = np.nonzero(near >= np.partition(near, place, axis=1)[:, [place]] - 1e-12)
            score = (candidates[row] * query[q]).sum(axis=1) / (lengths[row] * np.sqrt((query * query).sum(axis=1))[q])
            # One line for each id that has the vector.
            times = np.diff(id_ends, prepend=0)[row]
            at = np.repeat(id_ends[row] - np.cumsum(times), times) + np.arange(times.sum())
            q, vec_id, score = np.repeat(q, times), id_values[at], np.repeat(score, times)
            other = vec_id != query_ids[q]
            q, vec_id, score = q[other], vec_id[other], score[other]
            order = np.lexsort((vec_id, -score, q))
            q = q[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            out.append(pa.table([query_ids[q[best]], vec_id[order][best], score[order][best]], out[0].schema.names))
        return pa.concat_tables(out)

    queries = usable.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
    visits = queries.withColumn("visit", F.explode(leaves_to_visit("embedding"))).select("query_id", "embedding", "visit.*")
    split = F.element_at(F.create_map(*[F.lit(x) for leaf, n in parts.items() for x in (leaf, n)]), F.col("leaf"))
    rows = filed.withColumn("part", F.pmod(F.xxhash64("embedding"), split).cast("int"))
    found = visits.groupBy("leaf", "part").cogroup(rows.groupBy("leaf", "part")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
