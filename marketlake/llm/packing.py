"""Packing documents into training sequences of a fixed length, best fit.

Documents are encoded and cut into pieces of at most ``capacity`` tokens.
The packing goes in rounds, from the longest pieces to the shortest: all
pieces of one length look for the smallest gap that holds them at once,
pieces that want the same gap are served by rank, the gaps shrink, and the
next round starts. Pieces of equal length are interchangeable, and so are
sequences with equal gaps. So a round matches a count of pieces with runs of
sequences, and needs the number of pieces of each length (at most
``capacity`` figures) but no piece itself. Spark then numbers the pieces
within each length and looks up the place of each number, in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.encoding import encoder, text_runs
from marketlake.llm.memory import release_unused
from marketlake.llm.storage import stored

_RANK_BITS = 44


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, first
    sequence, offset), each for the ranks up to the next row of that length.

    The same packing as placing the pieces one by one, longest first, each
    into the smallest gap that holds it.
    """
    plan: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, number)
    sizes: list[int] = []  # the gaps in use, ascending
    opened = 0

    def add_gap(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                insort(sizes, gap)
                gaps[gap] = []
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first = capacity, opened
                number = -(-left // (capacity // length))
                opened += number
            each = gap // length  # a gap just used is still the smallest that fits
            full = min(number, left // each)
            rest = min(left - full * each, each) if full < number else 0
            for used, sequences, pieces in ((full, first, each), (min(rest, 1), first + full, rest)):
                for k in range(pieces if used else 0):
                    plan.append((length, rank, sequences, capacity - gap + k * length))
                    rank += used
                add_gap(gap - pieces * length, sequences, used)
            left -= full * each + rest
            add_gap(gap, first + full + (rest > 0), number - full - (rest > 0))
    return np.array(plan, np.int64).reshape(-1, 4)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """The pieces of each document, with their number among the pieces of the
    same length that the same task made (``part``, ``rank_in_part``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer_json).encode, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            release_unused(same_step=True)
            doc_ids, done = batch.column(0), 0
            for texts in text_runs(batch.column(1).to_pylist()):
                rows, pieces = [], []
                for i, ids in enumerate(encode(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part_ids = ids[at : at + 4 * capacity]
                        length = len(part_ids) // 4
                        rows.append((done + i, piece, at // 4, length, zlib.crc32(part_ids), seen[length]))
                        seen[length] += 1
                        pieces.append(part_ids)
                table = np.array(rows, np.int64)
                columns = [doc_ids.take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32))]
                columns += [pa.array(table[:, k]) for k in range(2, 6)] + [pa.array(np.full(len(rows), part, np.int32))]
                if with_ids:
                    offsets = np.append(0, np.cumsum(table[:, 3])).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(pieces), "<i4")))
                yield pa.RecordBatch.from_arrays(columns, names)
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, rank_in_part long, part int"
    schema += ", ids array<int>" if with_ids else ""
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = True
) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``capacity``.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Each
    document is its tokens and ``end_id``; only one longer than ``capacity``
    is cut. Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (the document's tokens before it), ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` (its place there) and, unless left out, its
    token ``ids``.

    A NULL or empty text is one piece holding ``end_id``. A NULL ``doc_id`` is
    kept. Repeated rows are packed as often as they occur. An empty table
    gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_json, capacity, end_id, with_ids))
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(parts.withColumn("ranks_before", F.coalesce(before, F.lit(0))))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit_plan(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = (plan[:, 0] << _RANK_BITS) + plan[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        row = plan[np.searchsorted(keys, (length << _RANK_BITS) + rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])], ["sequence_id", "offset"])

    ranked = pieces.join(parts.drop("n"), ["length", "part"])
    placed = ranked.withColumn("place", place("length", F.col("rank_in_part") + F.col("ranks_before")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"]
    return placed.select(*columns, *(["ids"] if with_ids else []))
