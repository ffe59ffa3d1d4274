"""Bounded training samples, and models fitted on them in one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.memory import release_unused


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; 0 for NULL."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def hash_place(key: Column) -> Column:
    """A place between 0 and 1, fixed by a hash of the key."""
    return F.shiftrightunsigned(F.xxhash64(key), 33) / float(1 << 31)


def share_for(rows: int, total: Column | int) -> Column:
    """A share of ``total`` keys that holds ``rows`` of them, almost surely.

    Keys with a hash place below it can be ranked in one task, however many
    tasks they come from.
    """
    return F.lit(rows + 6 * rows**0.5 + 20) / total


def balanced_sample(labelled: DataFrame, per_label: int, rows: int) -> DataFrame:
    """Up to ``per_label`` ids for each label, and ``rows`` in all.

    ``labelled`` has ``doc_id`` and ``label``. The choice follows a hash of
    the id, so it is the same in every run. Labels are counted first, and only
    slightly more rows than wanted are ranked.
    """
    known = labelled.dropna(subset=["doc_id", "label"])
    counted = known.join(known.groupBy("label").agg(F.count("*").alias("total")), "label")
    near = counted.withColumn("place", hash_place(F.col("doc_id"))).where(F.col("place") <= share_for(per_label, F.col("total")))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("place", "doc_id")))
    return ranked.where(F.col("rank") <= per_label).orderBy("rank", "label").limit(rows).select("doc_id", "label")


def uniform_sample(labelled: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` ids with their labels, chosen by a hash of the id."""
    known = labelled.dropna(subset=["doc_id", "label"])
    place = hash_place(F.col("doc_id"))
    return known.where(place <= share_for(rows, max(1, known.count()))).orderBy(place, "doc_id").limit(rows)


def fit_on_sample(docs: DataFrame, sample: DataFrame, fit: Callable[[list[str], list], object]) -> object:
    """Run ``fit(texts, labels)`` in a task over the sampled documents' texts.

    ``sample`` is bounded, so it is broadcast; the texts go to one task, and
    the driver gets the fitted model alone, or None without any rows.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused()
        rows = [row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))]
        if rows:
            rows.sort(key=lambda r: (r[0], r[1]))
            model = fit([r[1] for r in rows], [r[2] for r in rows])
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where(F.col("text").isNotNull())
    texts = texts.select(F.xxhash64("doc_id"), "text", "label").repartition(1)
    found = texts.mapInArrow(train, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else None
