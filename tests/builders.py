"""Small raw tables built row by row for hand-checked cases.

Every id, name and value in these rows is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import marts, staging
from marketlake.schemas import RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


def raw_frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    values = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(values, schema)


def raw_tables(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    """All eleven raw tables; those not given are empty."""
    return {name: raw_frame(spark, name, tables.get(name, [])) for name in RAW_SCHEMAS}


def fact_of(raw: dict[str, DataFrame]) -> DataFrame:
    s = staging.stage_all(raw)
    return marts.order_fact(
        s["stg_order_items"], s["stg_orders"], s["stg_products"], s["stg_customers"],
        s["stg_order_payments"], s["stg_order_reviews"], s["stg_sellers"],
    )


def order(order_id, customer_id="c1", purchased="2018-01-07 10:00:00", approved="2018-01-07 11:00:00",
          carrier="2018-01-09 09:00:00", delivered="2018-01-12 12:00:00", estimate="2018-01-20 00:00:00",
          status="delivered") -> dict:
    return {
        "order_id": order_id, "customer_id": customer_id, "order_status": status,
        "order_purchase_timestamp": ts(purchased) if purchased else None,
        "order_approved_at": approved,
        "order_delivered_carrier_date": ts(carrier) if carrier else None,
        "order_delivered_customer_date": ts(delivered) if delivered else None,
        "order_estimated_delivery_date": ts(estimate) if estimate else None,
    }


def item(order_id, n, price="21.33", freight="15.10", product="p1", seller="s1") -> dict:
    return {"order_id": order_id, "order_item_id": n, "product_id": product, "seller_id": seller,
            "price": money(price), "freight_value": money(freight)}


def payment(order_id, seq, value, kind="credit_card", installments=1) -> dict:
    return {"order_id": order_id, "payment_sequential": seq, "payment_type": kind,
            "payment_installments": installments, "payment_value": money(value)}


def review(review_id, order_id, score) -> dict:
    return {"review_id": review_id, "order_id": order_id, "review_score": score,
            "review_creation_date": ts("2018-01-13 00:00:00"),
            "review_answer_timestamp": ts("2018-01-14 10:00:00")}


def buyer(customer_id, person, state="SP", zip_code=1037) -> dict:
    return {"customer_id": customer_id, "customer_unique_id": person, "customer_zip_code_prefix": zip_code,
            "customer_city": "sao paulo", "customer_state": state}
