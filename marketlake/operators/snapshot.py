"""Point-in-time split of the order fact into history and a label window.

The cutoff is the latest purchase minus a number of calendar months, time
of day kept. The label window is ``[cutoff, cutoff + months)``, computed
from the cutoff, so when month-end clamping shortens it the newest purchase
falls in neither part.

The cutoff is a scalar subquery: Spark computes the maximum once and uses
it as a constant in every filter, with no join and no rows passing
through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.time import shift_months


def snapshot_bounds(fact: DataFrame, months: int = 6, ts: str = "purchased_at") -> tuple[Column, Column]:
    """``(cutoff, window_end)`` as constant columns derived from ``fact``."""
    latest = F.max(F.col(ts))
    cutoff = shift_months(latest, -months)
    bounds = fact.agg(
        F.struct(cutoff.alias("cutoff"), shift_months(cutoff, months).alias("window_end")).alias("b")
    ).scalar()
    return bounds.getField("cutoff"), bounds.getField("window_end")


def snapshot_split(
    fact: DataFrame, months: int = 6, ts: str = "purchased_at"
) -> tuple[DataFrame, DataFrame, Column, Column]:
    """``(history, label_window, cutoff, window_end)`` of the fact.

    History holds rows strictly before the cutoff; the label window rows
    with ``cutoff <= ts < window_end``. Rows with a NULL time are in neither.
    """
    cutoff, window_end = snapshot_bounds(fact, months, ts)
    history = fact.where(F.col(ts) < cutoff)
    label_window = fact.where((F.col(ts) >= cutoff) & (F.col(ts) < window_end))
    return history, label_window, cutoff, window_end


def snapshot_summary(fact: DataFrame, months: int = 6, ts: str = "purchased_at") -> DataFrame:
    """One row: cutoff, window end and the fact rows on each side of the cutoff."""
    cutoff, window_end = snapshot_bounds(fact, months, ts)
    t = F.col(ts)
    return fact.agg(
        F.count(F.when(t < cutoff, 1)).alias("history_rows"),
        F.count(F.when((t >= cutoff) & (t < window_end), 1)).alias("label_rows"),
    ).select(
        cutoff.alias("cutoff"), window_end.alias("window_end"), "history_rows", "label_rows"
    )
