"""Rollups that change grain before a join: payments, baskets, zip centroids.

Each is one ``groupBy`` with algebraic aggregates, so Spark combines
partially on the map side and shuffles at most one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import checkpoint_root


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: summed value, largest installment count, greatest type.

    Every payment row counts, exact repeats included. The payment type kept
    is the greatest in code-point order (``voucher`` over ``credit_card``),
    not the most frequent one.
    """
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.max("payment_installments").alias("max_payment_installments"),
        F.max("payment_type").alias("primary_payment_type"),
    )


def basket_rollup(items: DataFrame) -> DataFrame:
    """Per order and seller: item rows, summed price, summed freight."""
    return items.groupBy("order_id", "seller_id").agg(
        F.count("order_item_id").alias("number_of_items"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight_value"),
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One coordinate per zip prefix: plain mean of all its samples.

    Takes staged samples (``zip_code_prefix``, ``lat``, ``lng``); repeated
    samples and outliers count, NULL coordinates are ignored.
    """
    return geolocation.groupBy("zip_code_prefix").agg(
        F.avg("lat").alias("lat"),
        F.avg("lng").alias("lng"),
    )


def stored_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Zip centroids computed once and kept in the shared checkpoint folder.

    The samples table grows with the business but the centroids stay one
    row per zip prefix; storing them lets both the buyer and the seller
    lookup read the small result.
    """
    checkpoint_root(geolocation.sparkSession)
    return zip_centroids(geolocation).checkpoint()
