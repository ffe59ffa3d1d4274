"""Per-person feature steps over the order fact: RFM, reviews, categories, labels.

A person is ``customer_unique_id``; a NULL person is one group of its own.
Every step is a ``groupBy`` with partial aggregation, never a window over
a person: one person may place far more orders than anyone else, and a
window would pull all of that person's rows into one task. "Latest row"
and "most frequent" picks are done with ``max``/``min`` over structs, which
combine on the map side like any other aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSON = "customer_unique_id"


def rfm(history: DataFrame, cutoff: Column, per_order: bool = True) -> DataFrame:
    """Recency, frequency and monetary value per person.

    ``recency`` is the calendar days from the person's latest purchase to
    the cutoff date, ``frequency`` the distinct orders. With ``per_order``
    the history is first reduced to distinct (person, order, time, total)
    tuples, so each order's payment total counts once; without it the total
    counts once per fact row (items times reviews), as the classification
    features define it.
    """
    cols = [PERSON, "order_id", "purchased_at", "total_payment_value"]
    rows = history.select(*cols)
    if per_order:
        rows = rows.distinct()
    return rows.groupBy(PERSON).agg(
        F.datediff(cutoff.cast("date"), F.max("purchased_at").cast("date")).alias("recency"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("total_payment_value").cast("decimal(28,2)").alias("monetary"),
    )


def latest_row_key() -> Column:
    """Orders rows by purchase time desc, order id desc, score asc NULLs last.

    ``max`` of this struct picks the first row of that order: NULL sorts
    lowest in a struct field, so an unreviewed row loses a tie.
    """
    return F.struct(
        F.col("purchased_at").alias("t"),
        F.col("order_id").alias("o"),
        (-F.col("review_score")).alias("neg_score"),
    )


def review_features(history: DataFrame, low_score: int = 2) -> DataFrame:
    """Mean review score and a low-score flag on the latest row, per person.

    The mean is over fact rows (a three-item order weighs three times);
    NULL scores are ignored. ``last_order_low_review_flag`` is 1 when the
    latest row's score is at most ``low_score``, 0 otherwise or when that
    row has no review.
    """
    agg = history.groupBy(PERSON).agg(
        F.avg("review_score").alias("avg_review_score"),
        F.max(latest_row_key()).alias("latest"),
    )
    flag = F.when(F.col("latest.neg_score") >= -low_score, 1).otherwise(0)
    return agg.select(PERSON, "avg_review_score", flag.alias("last_order_low_review_flag"))


def rfm_and_reviews(history: DataFrame, cutoff: Column, low_score: int = 2) -> DataFrame:
    """Row-level RFM and review features of a person in one aggregation."""
    agg = history.groupBy(PERSON).agg(
        F.datediff(cutoff.cast("date"), F.max("purchased_at").cast("date")).alias("recency"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("total_payment_value").cast("decimal(28,2)").alias("monetary"),
        F.avg("review_score").alias("avg_review_score"),
        F.max(latest_row_key()).alias("latest"),
    )
    flag = F.when(F.col("latest.neg_score") >= -low_score, 1).otherwise(0)
    return agg.select(
        PERSON, "recency", "frequency", "monetary", "avg_review_score",
        flag.alias("last_order_low_review_flag"),
    )


def category_affinity(history: DataFrame, category: str = "product_category") -> DataFrame:
    """Distinct categories and the most frequent one per person.

    Rows with a NULL category are ignored. The favourite has the most fact
    rows; ties go to the later latest purchase, then to the smaller name in
    code-point order. People without a known category are absent.
    """
    per_category = (
        history.where(F.col(category).isNotNull())
        .groupBy(PERSON, category)
        .agg(F.count(F.lit(1)).alias("n"), F.max("purchased_at").alias("latest"))
    )
    pick = F.min(
        F.struct(
            (-F.col("n")).alias("neg_n"),
            # Epoch minus the time: an interval that is smaller for later purchases.
            (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.col("latest")).alias("neg_latest"),
            F.col(category).alias("c"),
        )
    )
    return per_category.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("number_of_unique_product_categories"),
        pick.getField("c").alias("most_frequent_product_category"),
    )


def future_labels(people: DataFrame, label_window: DataFrame) -> DataFrame:
    """``people`` with revenue and a came-back flag from the label window.

    Revenue sums each order's payment total once (distinct order, person,
    total, time tuples) and is 0 without a purchase; the flag is 1 when the
    person bought at all. Every column of ``people`` is kept. The NULL
    person never matches, so gets 0 and 0.
    """
    future = (
        label_window.select("order_id", PERSON, "total_payment_value", "purchased_at")
        .distinct()
        .groupBy(PERSON)
        .agg(F.sum("total_payment_value").cast("decimal(28,2)").alias("_revenue"), F.lit(1).alias("_bought"))
    )
    joined = people.join(future, on=PERSON, how="left")
    return joined.select(
        *[F.col(c) for c in people.columns],
        F.coalesce(F.col("_revenue"), F.lit(0).cast("decimal(28,2)")).alias("future_6m_revenue"),
        F.coalesce(F.col("_bought"), F.lit(0)).alias("will_return_in_6m"),
    )
