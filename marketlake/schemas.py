"""Typed schemas of the eleven raw marketplace tables.

Ids are text, money is ``decimal(18,2)`` so sums do not depend on partition
order, times carry no zone (``timestamp_ntz``). ``order_approved_at`` stays
text in the raw table: it arrives in mixed formats and is parsed by staging.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, D, B = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", S),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "buyers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("price", MONEY), ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", TS), ("review_answer_timestamp", TS),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I),
        ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
        ("product_width_cm", D),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S),
    ),
    "zip_geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "marketing_qualified_leads": _schema(
        ("mql_id", S), ("first_contact_date", TS), ("landing_page_id", S), ("origin", S),
    ),
    "closed_deals": _schema(
        ("mql_id", S), ("seller_id", S), ("sdr_id", S), ("sr_id", S), ("won_date", TS),
        ("business_segment", S), ("lead_type", S), ("lead_behaviour_profile", S),
        ("has_company", B), ("has_gtin", B), ("average_stock", S), ("business_type", S),
        ("declared_product_catalog_size", D), ("declared_monthly_revenue", MONEY),
    ),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
