"""Maintain the stored order fact while orders, items, payments and reviews stream in.

The four raw tables arrive as file streams in a landing folder. One query
reads all four (as order id plus the row encoded as JSON, so they share a
schema) and handles each micro-batch in three steps:

1. append the batch's rows to the streamed raw tables, partitioned by order
   bucket and batch id, replacing those partitions if the batch is replayed;
2. collect the order ids the batch touched and their buckets;
3. recompute those orders' fact rows from the touched buckets of the raw
   tables only and store them as a change to the fact
   (:func:`marketlake.plans.merge.merge_order_fact`), so a micro-batch
   costs in proportion to the buckets it touches, not to the history.

Every step is idempotent for a given batch id, so a restart that replays
the last batch leaves the same tables. Products, buyers and sellers are
dimensions read as they stand when the batch runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.plans.merge import merge_order_fact, order_fact_for_orders, read_order_fact
from marketlake.plans.staging import (
    stg_customers,
    stg_order_items,
    stg_order_payments,
    stg_order_reviews,
    stg_orders,
    stg_products,
    stg_sellers,
)
from marketlake.schemas import RAW_SCHEMAS
from marketlake.session import warehouse_root
from marketlake.sources.raw import read_raw
from marketlake.sources.storage import path_exists, write_table
from marketlake.streaming.ingest import raw_file_stream

# Parts of the streamed raw tables. Fixed once a stream has started.
ORDER_BUCKETS = 64
BUCKET = "order_bucket"

ORDER_TABLES = ("order_headers", "order_items", "order_payments", "order_reviews")


def order_bucket(order_id: Column) -> Column:
    """Stable bucket of an order id (NULL ids share one bucket)."""
    return F.pmod(F.xxhash64(order_id), F.lit(ORDER_BUCKETS)).cast("int")


def touched_buckets(order_ids: DataFrame) -> list[int]:
    """The distinct buckets of some order ids, at most ``ORDER_BUCKETS`` small integers."""
    return sorted(r[0] for r in order_ids.select(order_bucket(F.col("order_id"))).distinct().collect())


# JSON text keeps milliseconds only unless told otherwise.
_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _encoded_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    rows = raw_file_stream(spark, landing_dir, table)
    return rows.select(
        F.lit(table).alias("source"),
        F.col("order_id"),
        F.to_json(F.struct(*[F.col(c) for c in rows.columns]), _EXACT_TIMES).alias("payload"),
    )


def _raw_table(spark: SparkSession, root: str, table: str, buckets: list[int]) -> DataFrame:
    """The streamed raw rows of ``table`` in the given order buckets only.

    Read with the known schema, so a table whose batches so far were all
    empty (and so wrote no files) reads as empty instead of failing.
    """
    path = f"{root}/raw/{table}"
    schema = RAW_SCHEMAS[table]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored_schema = T.StructType(
        schema.fields + [T.StructField(BUCKET, T.IntegerType()), T.StructField("batch_id", T.LongType())]
    )
    stored = spark.read.schema(stored_schema).parquet(path)
    return stored.where(F.col(BUCKET).isin(buckets)).select(*schema.fieldNames())


def maintain_order_fact(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Process all order files that have arrived; return the stored fact.

    ``root`` holds the streamed raw tables, the fact and the checkpoint.
    ``products``, ``customers`` and ``sellers`` are staged dimensions.
    """
    fact_path = f"{root}/order_fact"
    stream = _encoded_stream(spark, landing_dir, ORDER_TABLES[0])
    for table in ORDER_TABLES[1:]:
        stream = stream.unionByName(_encoded_stream(spark, landing_dir, table))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read once for all four tables and the changed orders
        try:
            merge_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        for table in ORDER_TABLES:
            schema = RAW_SCHEMAS[table]
            rows = batch.where(F.col("source") == table).select(
                F.from_json("payload", schema, _EXACT_TIMES).alias("r")
            ).select("r.*")
            # Partitioned by order bucket, then batch: a replayed batch
            # replaces its own partitions, and a merge reads touched buckets only.
            write_table(
                rows.withColumns({BUCKET: order_bucket(F.col("order_id")), "batch_id": F.lit(batch_id).cast("long")}),
                f"{root}/raw/{table}",
                partition_by=[BUCKET, "batch_id"],
            )
        changed = batch.select("order_id").where(F.col("order_id").isNotNull()).distinct()
        buckets = touched_buckets(changed)
        recomputed = order_fact_for_orders(
            changed,
            stg_order_items(_raw_table(spark, root, "order_items", buckets)),
            stg_orders(_raw_table(spark, root, "order_headers", buckets)),
            products,
            customers,
            stg_order_payments(_raw_table(spark, root, "order_payments", buckets)),
            stg_order_reviews(_raw_table(spark, root, "order_reviews", buckets)),
            sellers,
        )
        merge_order_fact(spark, fact_path, changed, recomputed, number=batch_id + 1)

    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{root}/_checkpoints/order_fact")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    empty = {t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in ORDER_TABLES}
    fact_schema = order_fact_for_orders(
        spark.createDataFrame([], "order_id string"),
        stg_order_items(empty["order_items"]), stg_orders(empty["order_headers"]), products, customers,
        stg_order_payments(empty["order_payments"]), stg_order_reviews(empty["order_reviews"]), sellers,
    ).schema
    if not path_exists(spark, fact_path):
        return spark.createDataFrame([], fact_schema)
    return read_order_fact(spark, fact_path)


def streaming_order_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order fact maintained from the order files of a raw folder."""
    return maintain_order_fact(
        spark,
        raw_dir,
        f"{warehouse_root(spark, raw_dir)}/stream_fact",
        stg_products(read_raw(spark, raw_dir, "products")),
        stg_customers(read_raw(spark, raw_dir, "buyers")),
        stg_sellers(read_raw(spark, raw_dir, "sellers")),
    )
