"""Token ids of a corpus in ORC files, in document order.

ORC stores integer columns with run-length encoding, keeps minima, maxima
and a row index for every stripe, and can add Bloom filters. So a reader
takes stripes in parallel, and a lookup of some documents skips the stripes
and row groups that cannot hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketlake.llm.encoding import encoder, text_runs


def write_token_ids(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, stripe_bytes: int = 16 << 20, index_rows: int = 1000
) -> None:
    """Encode every text and write its ids, with ``end_id`` after each document.

    Files and the rows in them ascend by ``doc_id``; NULL ids come first, and
    rows that share an id are ordered by text. A NULL or empty text is
    ``end_id`` alone. Other columns of ``docs`` are not read. ``file_index``
    numbers the files, and ``start_in_file`` counts a file's ids before the
    document.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            done = 0
            for texts in text_runs(batch.column(1).to_pylist()):
                ids = [found + end for found in words.encode(texts)]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                offsets = np.append(0, np.cumsum(lengths))
                columns = [
                    batch.column(0).slice(done, len(ids)),
                    pa.array(np.full(len(ids), part, np.int32)),
                    pa.array(start + offsets[:-1]),
                    pa.array(lengths),
                    pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(ids), "<i4")),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file_index", "start_in_file", "n_tokens", "ids"])
                done, start = done + len(ids), start + int(offsets[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.mapInArrow(encode, f"doc_id {kind}, file_index int, start_in_file long, n_tokens long, ids array<int>")
    writer = rows.write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", str(stripe_bytes))
    writer.option("orc.row.index.stride", str(index_rows)).orc(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ``ids`` and ``n_tokens`` from the files, with ``start``:
    the ids of all documents before it."""
    rows = spark.read.orc(path)
    files = rows.groupBy("file_index").agg(F.sum("n_tokens").alias("in_file"))
    before = Window.orderBy("file_index").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = files.select("file_index", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("start_in_file")).alias("start")
    # A row for each file that the driver has listed anyway: small enough to send to every task.
    return rows.join(F.broadcast(files), "file_index").select("doc_id", start, "n_tokens", "ids")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The unsigned CRC-32 of each list of ids as little-endian 32-bit integers."""
    raw, offsets = ids.flatten().to_numpy().astype("<i4").tobytes(), np.append(0, np.cumsum(ids.value_lengths().to_numpy())) * 4
    return pa.array([zlib.crc32(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.int64())
