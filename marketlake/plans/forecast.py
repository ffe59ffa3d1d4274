"""Weekly sales forecasts per product category, with a trial on the latest weeks.

Weekly sales of a category are few and uneven, so the candidates are plain means
and medians of its latest weeks. Which of them is used is decided by how well
each would have forecast three earlier stretches, over all categories together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AHEAD = 8
# How many of the latest weeks a candidate looks at. The first is used where no earlier sales can decide.
MEANS, MEDIANS = (8, 4, 13, 26), (8, 13, 26)


def weekly_units(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items sold per product category and week of purchase, weeks starting on Monday.

    Items without a dated order are left out. An unknown or missing category is one of its own.
    """
    dated = orders.where(F.col("purchased_at").isNotNull())
    weeks = dated.select("order_id", F.date_trunc("week", "purchased_at").cast("date").alias("week"))
    sold = items.select("order_id", "product_id").join(weeks, "order_id")
    sold = sold.join(products.select("product_id", "product_category"), "product_id", "left")
    return sold.groupBy("product_category", "week").agg(F.count("*").alias("units"))


def _candidates(past: Column) -> Column:
    """Each candidate's forecast from the units of past weeks, latest first."""

    def mean(n: int) -> Column:
        return F.aggregate(F.slice(past, 1, n), F.lit(0).cast("bigint"), lambda a, b: a + b) / F.lit(n)

    def median(n: int) -> Column:
        ranked = F.array_sort(F.slice(past, 1, n))
        return (ranked[(n - 1) // 2] + ranked[n // 2]) / F.lit(2)

    return F.array(*[mean(n) for n in MEANS], *[median(n) for n in MEDIANS])


def forecast_units(weekly: DataFrame, earlier: int = 3) -> DataFrame:
    """Units sold and forecast per category for the eight weeks before that of the
    latest purchase (the trial) and the eight weeks from it on.

    Takes ``product_category``, ``week`` and ``units``. A forecast uses only weeks before its
    first one, for the choice of the candidate as well, and covers the categories
    sold in them. ``units`` is NULL from the week of the latest purchase on.
    """
    latest = weekly.agg(F.max("week")).first()[0]
    empty = weekly.sparkSession.createDataFrame([], "product_category string, week_start date, units bigint, forecast double")
    if latest is None:
        return empty
    starts = [latest - dt.timedelta(weeks=AHEAD * i) for i in range(earlier + 2)]
    series = weekly.groupBy("product_category").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("sold"), F.min("week").alias("first")
    )

    def units(week: Column) -> Column:
        return F.coalesce(F.try_element_at("sold", week), F.lit(0).cast("bigint"))

    start = F.col("start")
    past = F.transform(F.sequence(F.lit(1), F.lit(max(MEANS + MEDIANS))), lambda i: units(F.date_sub(start, i * 7)))
    weeks = F.transform(F.sequence(F.lit(0), F.lit(AHEAD - 1)), lambda i: F.date_add(start, i * 7))
    rows = series.withColumn("start", F.explode(F.array(*[F.lit(s) for s in starts]))).where(F.col("first") < start)
    rows = rows.select("product_category", "start", _candidates(past).alias("forecasts"),
                       F.transform(weeks, lambda w: F.struct(w.alias("week"), units(w).alias("units"))).alias("weeks"))

    def error(candidate: int) -> Column:
        of = F.col("forecasts")[candidate]
        return F.sum(F.aggregate("weeks", F.lit(0.0), lambda total, w: total + F.abs(w["units"] - of)))

    candidates = range(len(MEANS + MEDIANS))
    # One row per start: at most five.
    errors = {r["start"]: r[1:] for r in rows.where(start < latest).groupBy("start").agg(*[error(c) for c in candidates]).collect()}

    def best(of: int) -> int:
        known = [errors[s] for s in starts[of + 1 : of + 1 + earlier] if s in errors]
        return min(candidates, key=lambda c: (round(sum(e[c] for e in known), 6), c))

    chosen = F.when(start == starts[0], F.col("forecasts")[best(0)]).otherwise(F.col("forecasts")[best(1)])
    found = rows.where(start.isin(starts[:2])).select("product_category", "start", chosen.alias("forecast"), F.explode("weeks").alias("w"))
    known = F.when(start < F.lit(latest), F.col("w.units"))
    return found.select("product_category", F.col("w.week").alias("week_start"), known.alias("units"), "forecast")
