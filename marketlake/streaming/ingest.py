"""Continuous load of raw order files into the raw orders table.

A file stream watches a landing folder for new order files. Each
micro-batch is typed exactly as the batch load types it and appended by
Spark's file sink, whose commit log records which files each batch wrote:
after a stop (even mid-batch) the restarted query redoes the unfinished
batch and readers of the table only see committed files, so every input
row is stored exactly once. Late rows (old purchase times) are ordinary
rows here; nothing is windowed or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import RAW_SCHEMAS
from marketlake.session import warehouse_root
from marketlake.sources.raw import conform


def raw_file_stream(
    spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int = 16
) -> DataFrame:
    """Stream of a raw table's Parquet files arriving in a folder.

    Takes files named ``{table}*.parquet`` and all files inside folders of such names.
    """
    schema = RAW_SCHEMAS[table]
    stream = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        # By default, a file much older than the newest one seen is skipped for good.
        .option("maxFileAge", "36500d")
        .parquet(f"{landing_dir.rstrip('/')}/{table}*.parquet")
    )
    return conform(stream, schema)


def ingest_order_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 16,
) -> DataFrame:
    """Process every order file that has arrived, then return the stored table.

    The table has no rows, but its columns, as long as no file has arrived.

    Runs as an available-now trigger: all files present at start are
    processed in bounded micro-batches and the query stops. Run it on a
    schedule, or start the same query with a processing-time trigger to
    keep it running; both resume from ``checkpoint_path``.
    """
    stream = raw_file_stream(spark, landing_dir, "order_headers", max_files_per_trigger)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(table_path)


def streaming_order_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the order files of a raw folder into the streamed raw orders table."""
    root = f"{warehouse_root(spark, raw_dir)}/stream"
    return ingest_order_stream(
        spark, raw_dir, f"{root}/raw/order_headers", f"{root}/_checkpoints/order_headers"
    )
