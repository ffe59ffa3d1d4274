"""Revenue, customer, review and delivery reports.

Most reports read the order fact. Its grain is item x review, and an
order's payment total repeats on each of its rows, so every report states
whether it sums fact rows or first reduces to one row per order; the
``per_order`` variants give the corrected figures.

Sort orders spell out where NULLs go. Top-k reports end in ``orderBy``
followed by ``limit``, which Spark runs as a per-partition top-k and a
single small merge, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.time import month_start, shift_months, year_month_text
from marketlake.operators.customer import PERSON


def average_order_value(fact: DataFrame) -> DataFrame:
    """Mean payment total over distinct (order, total) pairs; one row, NULL if none."""
    pairs = fact.select("order_id", "total_payment_value").distinct()
    return pairs.agg(F.avg("total_payment_value").cast("double").alias("average_order_value"))


def customer_distribution(fact: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` buyer states by distinct people; a NULL state is a group.

    A person who ordered from two states counts in both. Ties go to the
    smaller state, NULL last.
    """
    counts = fact.groupBy("state").agg(F.count_distinct(PERSON).alias("number_of_customers"))
    return counts.orderBy(F.desc("number_of_customers"), F.asc_nulls_last("state")).limit(n)


def monthly_revenue_text(fact: DataFrame) -> DataFrame:
    """Item price summed per purchase month, keyed by ``yyyy-MM`` text.

    Sums fact rows, so an item counts once per review row of its order;
    freight is excluded and every order status counts.
    """
    return (
        fact.groupBy(year_month_text(F.col("purchased_at")).alias("sales_month"))
        .agg(F.sum("price").alias("monthly_revenue"))
        .orderBy(F.asc_nulls_last("sales_month"))
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Item price summed per purchase month, keyed by the month's first date."""
    return (
        fact.groupBy(month_start(F.col("purchased_at")).alias("sales_month"))
        .agg(F.sum("price").alias("monthly_revenue"))
        .orderBy(F.asc_nulls_last("sales_month"))
    )


def revenue_by_payment_method(fact: DataFrame, per_order: bool = False) -> DataFrame:
    """Payment total and distinct orders per primary payment type.

    By default the total is summed over fact rows, so an order's total
    counts once per item and review row (overcounting, kept as defined).
    With ``per_order`` each (order, type, total) counts once. Sorted by
    revenue descending with NULL first, then type.
    """
    rows = fact.select("order_id", "primary_payment_type", "total_payment_value")
    if per_order:
        rows = rows.distinct()
    return (
        rows.groupBy("primary_payment_type")
        .agg(
            F.sum("total_payment_value").cast("decimal(28,2)").alias("total_revenue"),
            F.count_distinct("order_id").alias("number_of_orders"),
        )
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("primary_payment_type"))
    )


def revenue_by_state(fact: DataFrame, n: int = 10, per_order: bool = False) -> DataFrame:
    """Top ``n`` buyer states by payment total.

    By default summed over fact rows (overcounting, kept as defined); with
    ``per_order`` over distinct (order, state, total) tuples. A NULL total
    ranks first; ties go to the smaller state, NULL last.
    """
    rows = fact.select("order_id", "state", "total_payment_value")
    if per_order:
        rows = rows.distinct()
    totals = rows.groupBy("state").agg(F.sum("total_payment_value").cast("decimal(28,2)").alias("total_revenue"))
    return totals.orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("state")).limit(n)


def top_customers(fact: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` people by spending, each order's payment total counted once.

    A NULL total ranks first; ties go to the smaller id, NULL last.
    """
    orders = fact.select("order_id", PERSON, "total_payment_value").distinct()
    spent = orders.groupBy(PERSON).agg(F.sum("total_payment_value").cast("decimal(28,2)").alias("total_spent"))
    return spent.orderBy(F.desc_nulls_first("total_spent"), F.asc_nulls_last(PERSON)).limit(n)


def late_delivery_impact(fact: DataFrame) -> DataFrame:
    """Reviewed orders and mean score for late versus on-time deliveries.

    Only rows with a review score count; the mean weighs every fact row.
    Undelivered orders are on time (``is_late`` is false for them).
    """
    return (
        fact.where(F.col("review_score").isNotNull())
        .groupBy("is_late")
        .agg(
            F.count_distinct("order_id").alias("number_of_orders"),
            F.avg("review_score").alias("average_review_score"),
        )
        .orderBy(F.asc_nulls_last("is_late"))
    )


def category_review_extremes(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best and ``n`` worst categories by mean review score.

    Per untranslated category: mean score over its rows (NULL if never
    reviewed) and distinct orders, reviewed or not. Best puts a NULL mean
    first, worst last; ties by name. Both lists are concatenated with
    duplicates kept, then sorted by mean descending (NULL first), then name.
    """
    per_category = (
        fact.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(
            F.avg("review_score").alias("average_review_score"),
            F.count_distinct("order_id").alias("number_of_reviews"),
        )
    )
    best = per_category.orderBy(
        F.desc_nulls_first("average_review_score"), F.asc("product_category")
    ).limit(n)
    worst = per_category.orderBy(
        F.asc_nulls_last("average_review_score"), F.asc("product_category")
    ).limit(n)
    return best.unionByName(worst).orderBy(
        F.desc_nulls_first("average_review_score"), F.asc("product_category")
    )


def category_monthly_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Item revenue and distinct orders per English category and month.

    ``products`` is the product-features mart; a product that is unknown,
    uncategorised or untranslated falls in the NULL category, so the
    categories of a month add up to that month's revenue.
    """
    categories = products.select("product_id", F.col("product_category").alias("category_english"))
    rows = fact.select("product_id", "order_id", "purchased_at", "price").join(categories, on="product_id", how="left")
    return rows.groupBy(
        "category_english", month_start(F.col("purchased_at")).alias("sales_month")
    ).agg(
        F.sum("price").alias("revenue"),
        F.count_distinct("order_id").alias("n_orders"),
    )


def _share(numerator: str, denominator: str):
    return F.when(F.col(denominator) > 0, F.col(numerator) / F.col(denominator))


def seller_delivery_scorecard(delivery: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: deliveries, late share, mean durations and distance, and
    the acquisition source of the seller's earliest won deal.

    ``delivery`` is the delivery-performance mart, ``sellers`` the seller
    dimension. The late share is over rows with a known lateness.
    """
    stats = (
        delivery.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count(F.when(F.col("is_late"), 1)).alias("n_late"),
            F.count("is_late").alias("_known"),
            F.avg("seller_handling_days").alias("avg_handling_days"),
            F.avg("carrier_transit_days").alias("avg_transit_days"),
            F.avg("distance_km").alias("avg_distance_km"),
        )
        .withColumn("late_share", _share("n_late", "_known"))
    )
    earliest = F.min(
        F.struct(
            F.col("won_date").isNull().alias("no_date"),
            F.col("won_date").alias("d"),
            F.col("lead_source").isNull().alias("no_source"),
            F.col("lead_source").alias("s"),
        )
    )
    source = sellers.groupBy("seller_id").agg(earliest.getField("s").alias("lead_source"))
    return stats.join(source, on="seller_id", how="left").select(
        "seller_id", "n_orders", "n_late", "late_share", "avg_handling_days",
        "avg_transit_days", "avg_distance_km", "lead_source",
    )


def route_delivery_summary(delivery: DataFrame) -> DataFrame:
    """Late share, mean distance and mean transit days per seller-to-buyer state route."""
    return (
        delivery.groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("is_late"), 1)).alias("_late"),
            F.count("is_late").alias("_known"),
            F.avg("distance_km").alias("avg_distance_km"),
            F.avg("carrier_transit_days").alias("avg_transit_days"),
        )
        .select(
            "seller_state", "customer_state", "n_rows",
            _share("_late", "_known").alias("late_share"),
            "avg_distance_km", "avg_transit_days",
        )
    )


def seller_monthly_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: items sold, item revenue, freight and orders.

    Reads staged items and orders directly (one row per unit sold, no
    review fan-out). Items of unknown orders fall in the NULL month. One
    seller may hold a large share of all items; every aggregate combines on
    the map side, and distinct orders are first spread by order id.
    """
    months = orders.select("order_id", month_start(F.col("purchased_at")).alias("sales_month"))
    rows = items.select("order_id", "seller_id", "price", "freight_value").join(months, on="order_id", how="left")
    return rows.groupBy("seller_id", "sales_month").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").alias("item_revenue"),
        F.sum("freight_value").alias("freight_value"),
        F.count_distinct("order_id").alias("n_orders"),
    )


def cohort_repeat_rate(orders: DataFrame, customers: DataFrame, horizons: tuple[int, ...] = (1, 3, 6)) -> DataFrame:
    """People grouped by the month of their first purchase, with how many
    bought again within each horizon (in calendar months).

    Reads staged orders (every status counts) and buyers; people are
    non-NULL ``customer_unique_id``. A return is a later purchase strictly
    after the first and strictly before first + horizon. Columns:
    ``cohort_month``, ``n_people`` and ``returned_{k}m`` per horizon.

    A horizon that ends after the latest purchase for some of the cohort is
    not over yet, and gives NULL.

    Plan: purchases are first reduced to the earliest and latest time of each
    person and day, so a person with a very large share of orders reaches the
    second grouping as one row a day.
    """
    purchases = orders.select("customer_id", "purchased_at").join(
        customers.select("customer_id", PERSON), on="customer_id", how="inner"
    ).where(F.col(PERSON).isNotNull() & F.col("purchased_at").isNotNull()).select(PERSON, "purchased_at")
    days = purchases.groupBy(PERSON, F.col("purchased_at").cast("date").alias("day")).agg(
        F.min("purchased_at").alias("earliest"), F.max("purchased_at").alias("latest")
    )
    people = days.groupBy(PERSON).agg(F.min("earliest").alias("first_at"), F.collect_list(F.struct("earliest", "latest")).alias("days"))
    # On the first day its latest purchase stands for any return: both lie within every horizon.
    after_first = F.transform(
        "days",
        lambda d: F.when(d["earliest"] > F.col("first_at"), d["earliest"]).when(d["latest"] > F.col("first_at"), d["latest"]),
    )
    people = people.select("first_at", F.array_min(after_first).alias("next_at"))
    cohorts = people.groupBy(month_start(F.col("first_at")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("n_people"),
        *[F.count(F.when(F.col("next_at") < shift_months(F.col("first_at"), k), 1)).alias(f"returned_{k}m") for k in horizons],
    )
    last = purchases.agg(F.max("purchased_at").cast("date")).scalar()
    over = [F.add_months("cohort_month", k + 1) <= last for k in horizons]
    returned = [F.when(done, F.col(f"returned_{k}m")).alias(f"returned_{k}m") for k, done in zip(horizons, over)]
    return cohorts.select("cohort_month", "n_people", *returned)


def review_answer_time(reviews: DataFrame, within_hours: int = 48) -> DataFrame:
    """Customer-service lag per review creation month and score.

    Over distinct staged review rows (exact repeats count once): the number
    of reviews, the mean hours from creation to answer (NULL when never
    answered) and how many were answered within ``within_hours``.
    """
    rows = reviews.select("review_id", "order_id", "review_score", "review_creation_at", "review_answered_at").distinct()
    seconds = F.timestamp_diff("SECOND", F.col("review_creation_at"), F.col("review_answered_at"))
    # Mean hours as one division of exact integer totals, so the result
    # does not depend on the order in which rows are summed.
    return (
        rows.withColumn("_s", seconds)
        .groupBy(month_start(F.col("review_creation_at")).alias("creation_month"), "review_score")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.sum("_s").alias("_total"),
            F.count("_s").alias("_answered"),
            F.count(F.when(F.col("_s") <= within_hours * 3600, 1)).alias("answered_within_48h"),
        )
        .select(
            "creation_month",
            "review_score",
            "n_reviews",
            F.when(F.col("_answered") > 0, F.col("_total") / (F.col("_answered") * 3600)).alias("avg_answer_hours"),
            "answered_within_48h",
        )
    )


def freight_share_by_route(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Freight against item revenue per seller state, buyer state and purchase month.

    Reads staged items, orders, buyers and sellers; one row per unit sold
    (no review fan-out). Unknown orders, buyers or sellers give NULL states
    or months. ``freight_share`` is total freight over total item revenue,
    NULL when the revenue is 0.

    Plan: the buyer's state and the month are resolved at order grain, the
    seller's state by a join, then one grouping with
    map-side combine.
    """
    order_side = orders.select(
        "order_id", "customer_id", month_start(F.col("purchased_at")).alias("sales_month")
    ).join(customers.select("customer_id", F.col("state").alias("customer_state")), on="customer_id", how="left")
    rows = items.select("order_id", "seller_id", "price", "freight_value").join(
        order_side.drop("customer_id"), on="order_id", how="left"
    )
    seller_states = sellers.select("seller_id", F.col("state").alias("seller_state"))
    rows = rows.join(seller_states, on="seller_id", how="left")
    totals = rows.groupBy("seller_state", "customer_state", "sales_month").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").alias("item_revenue"),
        F.sum("freight_value").alias("freight_value"),
    )
    share = F.when(
        F.col("item_revenue") != 0, F.col("freight_value").cast("double") / F.col("item_revenue").cast("double")
    )
    return totals.withColumn("freight_share", share)


def installment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Credit usage per purchase month: orders and payment value by payment
    type and installment count, with the share of the month's payment value.

    Reads staged payments (every row, exact repeats included) and orders;
    payments of unknown orders fall in the NULL month. ``value_share`` is
    the group's value over the month's total, NULL when that total is 0.
    The month total is a window over the already aggregated rows, one small
    partition per month.
    """
    months = orders.select("order_id", month_start(F.col("purchased_at")).alias("sales_month"))
    rows = payments.select("order_id", "payment_type", "payment_installments", "payment_value").join(months, on="order_id", how="left")
    mix = rows.groupBy("sales_month", "payment_type", "payment_installments").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("payment_value").alias("payment_value"),
    )
    month_total = F.sum("payment_value").over(Window.partitionBy("sales_month"))
    return mix.withColumn(
        "value_share",
        F.when(month_total != 0, F.col("payment_value").cast("double") / month_total.cast("double")),
    )


def seller_activity_gaps(items: DataFrame, orders: DataFrame, lapse_months: int = 3) -> DataFrame:
    """Per seller: first and last sale month, active months, item revenue,
    the longest run of months without a sale, and months since the last
    sale, flagged as lapsed from ``lapse_months`` on.

    Reads staged items and orders; items whose order (and so month) is
    unknown are left out. The reference month is the latest purchase month
    of all items. The gap looks at the seller's monthly rows in order; a
    seller has at most one row per month, however many items it sold.
    """
    months = orders.select("order_id", month_start(F.col("purchased_at")).alias("sales_month"))
    rows = items.select("order_id", "seller_id", "price").join(months, on="order_id", how="left")
    monthly = (
        rows.where(F.col("sales_month").isNotNull())
        .groupBy("seller_id", "sales_month")
        .agg(F.sum("price").alias("revenue"))
    )
    previous = F.lag("sales_month").over(Window.partitionBy("seller_id").orderBy("sales_month"))
    gaps = monthly.withColumn(
        "_gap", (F.months_between(F.col("sales_month"), previous) - 1).cast("int")
    )
    latest = monthly.agg(F.max("sales_month")).scalar()
    per_seller = gaps.groupBy("seller_id").agg(
        F.min("sales_month").alias("first_sale_month"),
        F.max("sales_month").alias("last_sale_month"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("revenue").alias("item_revenue"),
        F.max("_gap").alias("longest_gap_months"),
    )
    since = F.months_between(latest, F.col("last_sale_month")).cast("int")
    return per_seller.select(
        "seller_id", "first_sale_month", "last_sale_month", "active_months", "item_revenue",
        "longest_gap_months", since.alias("months_since_last_sale"), (since >= lapse_months).alias("is_lapsed"),
    )
