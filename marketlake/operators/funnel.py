"""Marketing funnel: each lead with its won deal, if any."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.time import days_between


def marketing_funnel(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Every staged lead joined to its staged deals by ``mql_id``.

    A lead without a deal keeps one row with NULL deal columns; a deal
    without a lead is dropped. ``lead_source`` is the lead's origin,
    ``won_date`` the deal's win as a date and ``days_from_lead_to_close``
    the days from first contact to the win (negative when won first).
    """
    d = deals.select("mql_id", "seller_id", "lead_type", "business_segment", "won_date")
    joined = leads.join(d, on="mql_id", how="left")
    won = F.col("won_date").cast("date")
    return joined.select(
        "mql_id",
        F.col("first_contact_date").cast("date").alias("first_contact_date"),
        F.col("origin").alias("lead_source"),
        "seller_id",
        "lead_type",
        "business_segment",
        won.alias("won_date"),
        days_between(won, F.col("first_contact_date")).alias("days_from_lead_to_close"),
    )
