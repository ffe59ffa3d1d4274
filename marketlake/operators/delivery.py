"""Per-order delivery durations, lateness and purchase calendar features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.time import day_of_week_sunday_zero, days_between


def delivery_metric_columns() -> dict[str, Column]:
    """Duration and lateness expressions over a staged order row.

    ``days_to_delivery`` runs purchase to delivery, ``seller_handling_days``
    approval to carrier and ``carrier_transit_days`` carrier to delivery,
    in calendar days; each may be negative and is NULL when a time is
    missing. ``is_late`` compares full times (noon on a midnight estimate is
    late) and is NULL when either time is missing; ``is_late_or_false``
    reads NULL as false.
    """
    is_late = F.col("delivered_to_customer_at") > F.col("estimated_delivery_at")
    return {
        "days_to_delivery": days_between(F.col("delivered_to_customer_at"), F.col("purchased_at")),
        "seller_handling_days": days_between(F.col("delivered_to_carrier_at"), F.col("approved_at")),
        "carrier_transit_days": days_between(
            F.col("delivered_to_customer_at"), F.col("delivered_to_carrier_at")
        ),
        "is_late": is_late,
        "is_late_or_false": F.coalesce(is_late, F.lit(False)),
    }


def delivery_metrics(orders: DataFrame) -> DataFrame:
    """Per staged order: the columns of :func:`delivery_metric_columns`."""
    cols = delivery_metric_columns()
    return orders.select("order_id", *[c.alias(name) for name, c in cols.items()])


def calendar_features(df: DataFrame, ts: str = "purchased_at") -> DataFrame:
    """Adds ``purchase_day_of_week`` (0 Sunday to 6 Saturday) and ``purchase_month``."""
    return df.withColumns(
        {
            "purchase_day_of_week": day_of_week_sunday_zero(F.col(ts)),
            "purchase_month": F.month(F.col(ts)),
        }
    )
