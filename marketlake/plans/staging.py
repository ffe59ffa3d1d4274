"""Staging: one renaming and typing projection per raw table.

None of these filters, deduplicates or changes the row count; they only
choose, rename and type columns, so Spark folds them into the scans that
follow (column pruning and predicate pushdown pass straight through).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.time import parse_iso_timestamp


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders with typed, renamed times and purchase and estimate dates.

    ``approved_at`` is parsed from text only when it is an ISO date-time;
    other layouts, blanks and junk become NULL.
    """
    return raw.select(
        "order_id",
        "customer_id",
        "order_status",
        F.col("order_purchase_timestamp").cast("timestamp_ntz").alias("purchased_at"),
        parse_iso_timestamp(F.col("order_approved_at")).alias("approved_at"),
        F.col("order_delivered_carrier_date").cast("timestamp_ntz").alias("delivered_to_carrier_at"),
        F.col("order_delivered_customer_date").cast("timestamp_ntz").alias("delivered_to_customer_at"),
        F.col("order_estimated_delivery_date").cast("timestamp_ntz").alias("estimated_delivery_at"),
        F.col("order_purchase_timestamp").cast("date").alias("purchase_date"),
        F.col("order_estimated_delivery_date").cast("date").alias("estimated_delivery_date"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    """Buyers: both customer ids, location renamed, text unchanged."""
    return raw.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Order items: four keys, price and freight."""
    return raw.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")


def stg_order_payments(raw: DataFrame) -> DataFrame:
    """Payments: order, sequence, type, installments and value."""
    return raw.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"
    )


def stg_order_reviews(raw: DataFrame) -> DataFrame:
    """Reviews: ids, score, title and message, creation and answer times."""
    return raw.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        F.col("review_creation_date").cast("timestamp_ntz").alias("review_creation_at"),
        F.col("review_answer_timestamp").cast("timestamp_ntz").alias("review_answered_at"),
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Products: category renamed (untranslated), seven measures kept."""
    return raw.select(
        "product_id",
        F.col("product_category_name").alias("product_category"),
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def stg_sellers(raw: DataFrame) -> DataFrame:
    """Sellers: id kept, location renamed."""
    return raw.select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
    )


def stg_geolocation(raw: DataFrame) -> DataFrame:
    """Coordinate samples, renamed; repeats and outliers stay."""
    return raw.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    )


def stg_marketing_qualified_leads(raw: DataFrame) -> DataFrame:
    """Leads: id, first contact as a date, landing page and origin."""
    return raw.select(
        "mql_id",
        F.col("first_contact_date").cast("date").alias("first_contact_date"),
        "landing_page_id",
        "origin",
    )


def stg_closed_deals(raw: DataFrame) -> DataFrame:
    """Won deals: fourteen columns unchanged; ``won_date`` stays a time."""
    return raw.select(
        "mql_id", "seller_id", "sdr_id", "sr_id", "won_date", "business_segment", "lead_type",
        "lead_behaviour_profile", "has_company", "has_gtin", "average_stock", "business_type",
        "declared_product_catalog_size", "declared_monthly_revenue",
    )


def stg_product_category_name_translation(raw: DataFrame) -> DataFrame:
    """Category translation: original and English names."""
    return raw.select("product_category_name", "product_category_name_english")


# Raw table name -> (staging function, staged relation name).
STAGING = {
    "order_headers": (stg_orders, "stg_orders"),
    "buyers": (stg_customers, "stg_customers"),
    "order_items": (stg_order_items, "stg_order_items"),
    "order_payments": (stg_order_payments, "stg_order_payments"),
    "order_reviews": (stg_order_reviews, "stg_order_reviews"),
    "products": (stg_products, "stg_products"),
    "sellers": (stg_sellers, "stg_sellers"),
    "zip_geolocation": (stg_geolocation, "stg_geolocation"),
    "marketing_qualified_leads": (stg_marketing_qualified_leads, "stg_marketing_qualified_leads"),
    "closed_deals": (stg_closed_deals, "stg_closed_deals"),
    "category_translation": (
        stg_product_category_name_translation,
        "stg_product_category_name_translation",
    ),
}


def stage_all(raw_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged relations keyed by staged name, for every raw table given."""
    return {
        staged_name: fn(raw_tables[raw_name])
        for raw_name, (fn, staged_name) in STAGING.items()
        if raw_name in raw_tables
    }
