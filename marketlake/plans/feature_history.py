"""Customer features and return labels at every month start, from stored daily totals.

The order fact is read once: what it says about people is kept as totals per
person and day, and per person, category and day. Those of several days add up,
since an order has one purchase time. A later month therefore brings in only its own fact
rows, and features at any number of cutoffs come from the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.time import days_between, month_start, shift_months
from marketlake.operators.customer import PERSON, latest_row_key
from marketlake.sources.storage import write_table

PEOPLE = (
    f"{PERSON} string, day date, orders bigint, paid decimal(38,2), score_sum bigint, scores bigint, "
    "latest struct<t: timestamp_ntz, o: string, neg_score: int>, month date"
)
CATEGORIES = f"{PERSON} string, product_category string, day date, rows bigint, latest timestamp_ntz, month date"
HISTORY = (
    f"{PERSON} string, recency int, frequency bigint, monetary decimal(28,2), avg_review_score double, "
    "last_order_low_review_flag int, number_of_unique_product_categories bigint, "
    "most_frequent_product_category string, will_return_in_6m int, cutoff date"
)


def daily_totals(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Totals of the fact's rows per person and day, and per person, category and day.

    Rows without a purchase time are left out, and so are unknown categories
    from the second. The NULL person is one person.
    """
    month = month_start(F.col("day")).alias("month")
    rows = fact.where(F.col("purchased_at").isNotNull()).withColumn("day", F.col("purchased_at").cast("date"))
    people = rows.groupBy(PERSON, "day").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_payment_value").cast("decimal(38,2)").alias("paid"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scores"),
        F.max(latest_row_key()).alias("latest"),
    )
    categories = rows.where(F.col("product_category").isNotNull()).groupBy(PERSON, "product_category", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.max("purchased_at").alias("latest")
    )
    return people.select("*", month), categories.select("*", month)


def _favourites(categories: DataFrame) -> DataFrame:
    """Per person and month with purchases: categories bought for the first time,
    and the best of the month's categories by all rows so far.

    A category only gains rows and later purchases, so the best entry of all months
    up to a cutoff is the favourite at that cutoff.
    """
    monthly = categories.groupBy(PERSON, "product_category", "month").agg(
        F.sum("rows").alias("rows"), F.max("latest").alias("latest")
    )
    so_far = Window.partitionBy(PERSON, "product_category").orderBy("month")
    entry = F.struct(
        (-F.sum("rows").over(so_far)).alias("neg_rows"),
        (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.col("latest")).alias("neg_latest"),
        F.col("product_category").alias("name"),
    )
    first = (F.row_number().over(so_far) == 1).cast("bigint")
    entries = monthly.select(PERSON, "month", first.alias("first"), entry.alias("entry"))
    return entries.groupBy(PERSON, "month").agg(F.sum("first").alias("new_categories"), F.min("entry").alias("favourite"))


def features_by_month(people: DataFrame, categories: DataFrame, low_score: int = 2, months: int = 6) -> DataFrame:
    """One row per month start and person who bought before it.

    Cutoffs run from the month after the earliest purchase to the month of the
    latest. The features are those of :func:`marketlake.plans.marts.customer_features`
    at each cutoff. The label is NULL while its window reaches past the latest purchase.

    Windows hold one row per person and month with purchases, however much was bought.
    """
    monthly = people.groupBy(PERSON, "month").agg(
        *[F.sum(c).alias(c) for c in ("orders", "paid", "score_sum", "scores")], F.max("latest").alias("latest")
    )
    # The NULL person matches nothing here, and so has no category features.
    monthly = monthly.join(_favourites(categories), on=[PERSON, "month"], how="left")
    by_month = Window.partitionBy(PERSON).orderBy("month")
    totals = ("orders", "paid", "score_sum", "scores", "new_categories")
    states = monthly.select(
        PERSON,
        "month",
        F.lead("month").over(by_month).alias("next"),
        *[F.sum(c).over(by_month).alias(c) for c in totals],
        F.max("latest").over(by_month).alias("latest"),
        F.min("favourite").over(by_month).alias("favourite"),
    )
    newest = people.agg(F.max("latest")["t"]).scalar()
    end = month_start(newest)
    # A state holds at every cutoff up to the person's next month with purchases.
    cutoffs = F.sequence(F.add_months("month", 1), F.coalesce("next", end), F.expr("interval 1 month"))
    rows = states.where(F.col("month") < end).withColumn("cutoff", F.explode(cutoffs))
    window_end = F.add_months("cutoff", months)
    returned = F.col(PERSON).isNotNull() & F.coalesce(F.col("next") < window_end, F.lit(False))
    return rows.select(
        "cutoff",
        PERSON,
        days_between(F.col("cutoff"), F.col("latest.t")).alias("recency"),
        F.col("orders").alias("frequency"),
        F.col("paid").cast("decimal(28,2)").alias("monetary"),
        F.try_divide("score_sum", "scores").alias("avg_review_score"),
        F.when(F.col("latest.neg_score") >= -low_score, 1).otherwise(0).alias("last_order_low_review_flag"),
        F.col("new_categories").alias("number_of_unique_product_categories"),
        F.col("favourite.name").alias("most_frequent_product_category"),
        F.when(window_end.cast("timestamp_ntz") <= newest, returned.cast("int")).alias("will_return_in_6m"),
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history at ``path``."""
    stored = spark.read.schema(HISTORY).parquet(f"{path}/history")
    return stored.select("cutoff", *[c for c in stored.columns if c != "cutoff"])


def add_months_of_purchases(fact: DataFrame, path: str) -> DataFrame:
    """Bring the history at ``path`` up to date with ``fact``, and return it.

    ``fact`` holds all fact rows of one or more whole months: all there are at
    first, later only new or changed months. Their daily totals replace those stored
    for the same months. Cutoffs that the months can change are written again: those
    after them, and those up to six months before, whose labels they decide.
    Adding the same rows again changes nothing.
    """
    spark = fact.sparkSession
    people, categories = daily_totals(fact)
    write_table(people, f"{path}/people", partition_by=["month"])
    write_table(categories, f"{path}/categories", partition_by=["month"])
    features = features_by_month(
        spark.read.schema(PEOPLE).parquet(f"{path}/people"), spark.read.schema(CATEGORIES).parquet(f"{path}/categories")
    )
    since = fact.agg(month_start(shift_months(F.min("purchased_at"), -6))).scalar()
    changed = features.where(F.col("cutoff") >= since)
    write_table(changed.hint("rebalance", "cutoff"), f"{path}/history", partition_by=["cutoff"])
    return read_history(spark, path)
