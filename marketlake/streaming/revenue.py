"""Monthly item revenue, maintained while order items stream in.

Items arrive as a stream; each is looked up in the order table (its
purchase month) and in the review counts (an item counts once per review
row of its order, at least once). A stateful aggregation keeps one
running sum per month in the checkpointed state store. There is no
watermark on purpose: an item of an old month still updates that month,
and the state is small (one row per month).

Each micro-batch writes the complete result, replacing the stored table,
so replaying a batch after a restart gives the same table and nothing is
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.time import month_start
from marketlake.plans.staging import stg_order_reviews, stg_orders
from marketlake.session import warehouse_root
from marketlake.sources.raw import read_raw
from marketlake.sources.storage import read_table, write_table
from marketlake.streaming.ingest import raw_file_stream


def monthly_revenue_updates(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Running revenue per purchase month over a stream of raw order items.

    ``orders`` and ``reviews`` are staged, static tables. Items without an
    order fall in the NULL month.
    """
    months = orders.select("order_id", month_start(F.col("purchased_at")).alias("sales_month"))
    review_counts = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    enriched = items.select("order_id", "price").join(months, on="order_id", how="left")
    enriched = enriched.join(review_counts, on="order_id", how="left")
    weight = F.greatest(F.coalesce(F.col("n_reviews"), F.lit(0)), F.lit(1))
    return enriched.groupBy("sales_month").agg(
        F.sum(F.col("price") * weight).cast("decimal(28,2)").alias("monthly_revenue")
    )


def maintain_monthly_revenue(
    spark: SparkSession,
    landing_dir: str,
    orders: DataFrame,
    reviews: DataFrame,
    table_path: str,
    checkpoint_path: str,
) -> DataFrame:
    """Process all item files that have arrived; return the stored monthly table."""
    updates = monthly_revenue_updates(raw_file_stream(spark, landing_dir, "order_items"), orders, reviews)

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, table_path)

    query = (
        updates.writeStream.outputMode("complete")
        .foreachBatch(replace_table)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_table(spark, table_path).orderBy(F.asc_nulls_last("sales_month"))


def streaming_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue maintained from the item files of a raw folder."""
    root = f"{warehouse_root(spark, raw_dir)}/stream"
    return maintain_monthly_revenue(
        spark,
        raw_dir,
        stg_orders(read_raw(spark, raw_dir, "order_headers")),
        stg_order_reviews(read_raw(spark, raw_dir, "order_reviews")),
        f"{root}/monthly_revenue",
        f"{root}/_checkpoints/monthly_revenue",
    )
