"""The seven marts: order fact, delivery performance, two customer training
sets, seller and product dimensions, and user-item interactions.

Inputs are staged relations (see :mod:`marketlake.plans.staging`). Marts
that read the order fact take it as an argument, so a warehouse build can
pass the stored fact and every mart scans it instead of re-joining raw
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.geo import haversine_km
from marketlake.operators.customer import (
    PERSON,
    category_affinity,
    future_labels,
    rfm,
    rfm_and_reviews,
)
from marketlake.operators.delivery import calendar_features, delivery_metric_columns
from marketlake.operators.funnel import marketing_funnel
from marketlake.operators.rollups import basket_rollup, payment_rollup, stored_zip_centroids
from marketlake.operators.snapshot import snapshot_split

ORDER_FACT_COLUMNS = (
    "order_item_id", "order_id", "seller_id", "product_id", "customer_id", "customer_unique_id",
    "purchased_at", "order_status", "delivered_to_customer_at", "product_category", "seller_city",
    "seller_state", "city", "state", "price", "freight_value", "total_payment_value",
    "max_payment_installments", "primary_payment_type", "review_score", "review_comment_message",
    "days_to_delivery", "is_late",
)


def order_header_facts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order-grain part of the fact: order, buyer and delivery columns.

    Built at order grain (one row per order) before meeting the items, so
    the buyer join and the delivery arithmetic run once per order rather
    than once per item and review.
    """
    metrics = delivery_metric_columns()
    o = orders.select(
        "order_id", "customer_id", "order_status", "purchased_at", "delivered_to_customer_at",
        metrics["days_to_delivery"].alias("days_to_delivery"),
        metrics["is_late_or_false"].alias("is_late"),
    )
    buyers = customers.select("customer_id", PERSON, "city", "state")
    return o.join(buyers, on="customer_id", how="left")


def order_fact(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Wide sales fact at item x review grain.

    Items drive every join: an order without items is absent and an item
    whose order, product or seller is unknown keeps NULLs. Each review of
    the order yields its own row (two reviews double the order's rows); an
    unreviewed order keeps one row with NULL review columns. Payment totals
    repeat on every row of the order. ``is_late`` is false when the
    delivery or the estimate is missing.

    Plan: Spark broadcasts products and sellers while they are small in bytes;
    the order, payment and review sides are all keyed by ``order_id`` so
    they share one hash partitioning of the items.
    """
    product_dim = products.select("product_id", "product_category")
    seller_dim = sellers.select(
        "seller_id", F.col("city").alias("seller_city"), F.col("state").alias("seller_state")
    )
    item_rows = items.select("order_item_id", "order_id", "seller_id", "product_id", "price", "freight_value")
    enriched = item_rows.join(product_dim, on="product_id", how="left")
    enriched = enriched.join(seller_dim, on="seller_id", how="left")
    headers = order_header_facts(orders, customers)
    review_rows = reviews.select("order_id", "review_score", "review_comment_message")
    fact = (
        enriched.join(headers, on="order_id", how="left")
        .join(payment_rollup(payments), on="order_id", how="left")
        .join(review_rows, on="order_id", how="left")
    )
    return fact.select(*ORDER_FACT_COLUMNS)


def delivery_performance(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Lateness and duration labels with calendar, distance and basket features.

    One row per delivered order that has a readable approval time and each
    distinct seller of its items; an order without items keeps one row with
    NULL seller and basket columns. ``is_late`` is NULL when the estimate is
    missing. The distance is between the seller's and the buyer's zip
    centroids, NULL when either is unknown.
    """
    delivered = orders.where(
        F.col("delivered_to_customer_at").isNotNull() & F.col("approved_at").isNotNull()
    )
    metrics = delivery_metric_columns()
    base = calendar_features(
        delivered.select(
            "order_id", "customer_id", "purchased_at",
            *[metrics[c].alias(c) for c in ("is_late", "seller_handling_days", "carrier_transit_days")],
        )
    )

    centroids = stored_zip_centroids(geolocation)
    seller_rows = sellers.select(
        "seller_id", F.col("state").alias("seller_state"), F.col("zip_code_prefix").alias("s_zip")
    )
    buyer_zip = customers.select("customer_id", F.col("state").alias("customer_state"), F.col("zip_code_prefix").alias("c_zip"))
    buyer_geo = buyer_zip.join(centroids.toDF("c_zip", "c_lat", "c_lng"), on="c_zip", how="left")
    seller_geo = seller_rows.join(centroids.toDF("s_zip", "s_lat", "s_lng"), on="s_zip", how="left")
    joined = base.join(buyer_geo, on="customer_id", how="left").join(
        basket_rollup(items), on="order_id", how="left"
    )
    joined = joined.join(seller_geo, on="seller_id", how="left")
    return joined.select(
        "order_id",
        "customer_id",
        "purchased_at",
        "seller_id",
        "is_late",
        "seller_handling_days",
        "carrier_transit_days",
        "purchase_day_of_week",
        "purchase_month",
        haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")).alias("distance_km"),
        "number_of_items",
        "total_price",
        "total_freight_value",
        "seller_state",
        "customer_state",
    )


def customer_lifetime_value(fact: DataFrame, horizon_months: int = 6) -> DataFrame:
    """Regression training set: RFM before the cutoff, revenue after it.

    History and future revenue both count each order's payment total once.
    Only people with a purchase before the cutoff appear.
    """
    history, label_window, cutoff, _ = snapshot_split(fact, horizon_months)
    features = rfm(history, cutoff, per_order=True)
    return future_labels(features, label_window).select(
        PERSON, "recency", "frequency", "monetary", "future_6m_revenue"
    )


def customer_features(fact: DataFrame, horizon_months: int = 6, low_score: int = 2) -> DataFrame:
    """Classification training set: RFM, satisfaction and category features
    before the cutoff, and whether the person bought again within the horizon.

    ``monetary`` here sums the payment total over every history fact row
    (so it repeats per item and review), unlike the lifetime-value set. The
    NULL person keeps NULL category features and a 0 label.
    """
    history, label_window, cutoff, _ = snapshot_split(fact, horizon_months)
    base = rfm_and_reviews(history, cutoff, low_score).join(
        category_affinity(history), on=PERSON, how="left"
    )
    return future_labels(base, label_window).select(
        PERSON,
        "recency",
        "frequency",
        "monetary",
        "avg_review_score",
        "last_order_low_review_flag",
        "number_of_unique_product_categories",
        "most_frequent_product_category",
        "will_return_in_6m",
    )


def seller_dimension(sellers: DataFrame, leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Every seller with its acquisition funnel rows.

    A seller without a deal keeps one row with NULL funnel columns; a seller
    with two deals gets two rows. Deals of unknown sellers do not appear.
    """
    funnel = marketing_funnel(leads, deals).where(F.col("seller_id").isNotNull())
    s = sellers.select("seller_id", F.col("city").alias("seller_city"), F.col("state").alias("seller_state"))
    return s.join(funnel, on="seller_id", how="left").select(
        "seller_id",
        "seller_city",
        "seller_state",
        "lead_source",
        "lead_type",
        "business_segment",
        "first_contact_date",
        "won_date",
        "days_from_lead_to_close",
    )


def product_features(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each product with its English category and physical measures.

    The category is matched exactly; an untranslated or missing category is
    NULL, never the original name.
    """
    t = translation.select(
        F.col("product_category_name").alias("product_category"),
        F.col("product_category_name_english").alias("category_english"),
    )
    joined = products.join(t, on="product_category", how="left")
    return joined.select(
        "product_id",
        F.col("category_english").alias("product_category"),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def user_item_interactions(fact: DataFrame) -> DataFrame:
    """Distinct (person, product) pairs bought; NULLs are values of their own."""
    return fact.select(PERSON, "product_id").distinct()
