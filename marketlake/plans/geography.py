"""Seller-to-buyer distances per order item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.geo import haversine_km
from marketlake.operators.rollups import stored_zip_centroids


def item_distances(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Distance in km between the seller's and the buyer's zip centroids, per item.

    Inputs are staged. The buyer is the one whose ``customer_id`` the order
    names. NULL when the order, buyer, seller or either centroid is missing.
    The buyer side is resolved at order grain before meeting the items.
    """
    centroids = stored_zip_centroids(geolocation)
    seller_rows = sellers.select("seller_id", F.col("zip_code_prefix").alias("s_zip"))
    buyer_zip = customers.select("customer_id", F.col("zip_code_prefix").alias("c_zip"))
    order_geo = (
        orders.select("order_id", "customer_id")
        .join(buyer_zip, on="customer_id", how="left")
        .join(centroids.toDF("c_zip", "c_lat", "c_lng"), on="c_zip", how="left")
        .select("order_id", "c_lat", "c_lng")
    )
    seller_geo = seller_rows.join(centroids.toDF("s_zip", "s_lat", "s_lng"), on="s_zip", how="left").drop("s_zip")
    rows = items.select("order_id", "order_item_id", "seller_id").join(order_geo, on="order_id", how="left")
    rows = rows.join(seller_geo, on="seller_id", how="left")
    return rows.select(
        "order_id",
        "order_item_id",
        haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")).alias("distance_km"),
    )
