"""Reports for running the shop: payments, lateness, backlog, cross-selling, complaints, lead channels and cities.

All read staged tables at their own grain, not the order fact, so reviews and
further payments never multiply a row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.functions.time import days_between, month_start
from marketlake.operators.customer import PERSON

MONEY = "decimal(28,2)"


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's items plus freight against what was paid for it.

    Covers every order id found in any of the tables. Payments that repeat an
    order and sequence number are copies: one counts as paid, the others add
    up to ``repeated_value``. ``outcome`` is ``no_items``, ``unpaid``,
    ``match``, ``short`` or ``over``.
    """
    owed = items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).cast(MONEY).alias("order_value"))
    once = payments.groupBy("order_id", "payment_sequential").agg(
        F.max("payment_value").alias("value"), F.sum("payment_value").alias("all_copies")
    )
    paid = once.groupBy("order_id").agg(
        F.sum("value").cast(MONEY).alias("paid_value"),
        F.sum(F.col("all_copies") - F.col("value")).cast(MONEY).alias("repeated_value"),
    )
    known = orders.select("order_id").where("order_id IS NOT NULL").distinct()
    joined = known.join(owed.where("order_id IS NOT NULL"), "order_id", "full").join(
        paid.where("order_id IS NOT NULL"), "order_id", "full"
    )
    difference = (F.col("paid_value") - F.col("order_value")).cast(MONEY)
    outcome = (
        F.when(F.col("order_value").isNull(), "no_items")
        .when(F.col("paid_value").isNull(), "unpaid")
        .when(difference == 0, "match")
        .when(difference < 0, "short")
        .otherwise("over")
    )
    repeated = F.coalesce("repeated_value", F.lit(0)).cast(MONEY).alias("repeated_value")
    return joined.select(
        "order_id", "order_value", "paid_value", repeated, difference.alias("difference"), outcome.alias("outcome")
    )


def category_delivery_lateness(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Late share and mean delay in days per product category and purchase month.

    An order with a delivery and an estimated time counts once in each
    category among its items; a NULL category is one of its own.
    """
    delivered = orders.where(F.col("delivered_to_customer_at").isNotNull() & F.col("estimated_delivery_at").isNotNull())
    delivered = delivered.select(
        "order_id",
        month_start(F.col("purchased_at")).alias("purchase_month"),
        (F.col("delivered_to_customer_at") > F.col("estimated_delivery_at")).alias("late"),
        days_between(F.col("delivered_to_customer_at"), F.col("estimated_delivery_at")).alias("delay"),
    )
    categories = items.select("order_id", "product_id").join(
        products.select("product_id", "product_category"), "product_id", "left"
    )
    rows = delivered.join(categories.select("order_id", "product_category").distinct(), "order_id")
    late = F.when(F.col("late"), F.col("delay"))
    return rows.groupBy("product_category", "purchase_month").agg(
        F.count("*").alias("n_orders"),
        (F.count(late) / F.count("*")).alias("late_share"),
        F.avg("delay").alias("mean_delay_days"),
        F.avg(late).alias("mean_days_late"),
    )


def category_cross_sell(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories that the same people buy, and their lift over chance.

    A person counts once for a category, however much they buy. The pairs come
    from each person's set of categories, which the catalogue bounds.
    """
    buyers = orders.select("order_id", "customer_id").join(customers.select("customer_id", PERSON), "customer_id")
    bought = items.select("order_id", "product_id").join(products.select("product_id", "product_category"), "product_id")
    bought = bought.where(F.col("product_category").isNotNull()).select("order_id", "product_category").distinct()
    sets = (
        bought.join(buyers.where(F.col(PERSON).isNotNull()).select("order_id", PERSON), "order_id")
        .groupBy(PERSON)
        .agg(F.array_sort(F.collect_set("product_category")).alias("categories"))
    )
    buyers_of = sets.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count("*").alias("n"))
    later = F.expr("transform(categories, (a, i) -> transform(slice(categories, i + 2, size(categories)), b -> struct(a AS category_a, b AS category_b)))")
    pairs = sets.where(F.size("categories") > 1).select(F.explode(F.flatten(later)).alias("pair"))
    pairs = pairs.groupBy("pair.category_a", "pair.category_b").agg(F.count("*").alias("n_both"))
    found = pairs.join(buyers_of.select(F.col("category").alias("category_a"), F.col("n").alias("n_a")), "category_a")
    found = found.join(buyers_of.select(F.col("category").alias("category_b"), F.col("n").alias("n_b")), "category_b")
    everyone = sets.agg(F.count("*")).scalar()
    lift = F.col("n_both").cast("double") * everyone / (F.col("n_a").cast("double") * F.col("n_b"))
    return found.select("category_a", "category_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def low_review_terms(reviews: DataFrame, items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The words that stand out in the messages of low-scored reviews, per product category.

    ``excess`` is how many more low-scored reviews (score 1 or 2) hold the word
    than its share of all the category's reviews would give. The ``k`` greatest
    are kept, of those above 0; ties go to the smaller word. A review counts
    once in each category among its order's items, and once for a word; a NULL
    category is one of its own.
    """
    low = F.coalesce(F.col("review_score") <= 2, F.lit(False)).alias("low")
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"([\p{L}\p{M}]+)"))).alias("words")
    written = reviews.where(F.col("review_comment_message").isNotNull()).select("review_id", "order_id", low, words).distinct()
    categories = items.select("order_id", "product_id").join(
        products.select("product_id", "product_category"), "product_id", "left"
    )
    counted = written.join(categories.select("order_id", "product_category").distinct(), "order_id")
    totals = counted.groupBy(F.col("product_category").alias("of")).agg(
        F.count("*").alias("all_reviews"), F.count_if("low").alias("all_low")
    )
    terms = counted.select("product_category", "low", F.explode("words").alias("word"))
    terms = terms.groupBy("product_category", "word").agg(F.count("*").alias("n_reviews"), F.count_if("low").alias("n_low"))
    rows = terms.join(totals, F.col("product_category").eqNullSafe(F.col("of")))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("n_low", "all_reviews", "n_reviews", "all_low")}
    lead = exact["n_low"] * exact["all_reviews"] - exact["n_reviews"] * exact["all_low"]  # excess without division
    first = Window.partitionBy("product_category").orderBy(F.desc("lead"), "word")
    ranked = rows.withColumn("lead", lead).where("lead > 0").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    excess = F.col("n_low") - F.col("n_reviews") * F.col("all_low") / F.col("all_reviews")
    return ranked.select("product_category", "rank", "word", "n_reviews", "n_low", excess.alias("excess"))


def lead_channel_return(leads: DataFrame, deals: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Leads, won deals and later sales of the sellers won, per lead source.

    A seller won more than once belongs to its earliest deal. Only items
    ordered at or after that deal count, whatever the order's status.
    """
    source = F.col("origin").alias("lead_source")
    won = leads.select("mql_id", source, "first_contact_date").join(deals.select("mql_id", "seller_id", "won_date"), "mql_id")
    closed = won.groupBy("lead_source").agg(
        F.count_distinct("mql_id").alias("n_won"),
        F.avg(days_between(F.col("won_date"), F.col("first_contact_date"))).alias("mean_days_to_close"),
    )
    totals = leads.groupBy(source).agg(F.count("*").alias("n_leads"))

    first_deal = F.min(F.struct("won_date", "mql_id", "lead_source"))
    sellers = won.where("seller_id IS NOT NULL AND won_date IS NOT NULL").groupBy("seller_id").agg(first_deal.alias("deal"))
    sales = items.select("order_id", "seller_id", "price").join(sellers, "seller_id")
    sales = sales.join(orders.select("order_id", "purchased_at"), "order_id").where("purchased_at >= deal.won_date")
    per_seller = sales.groupBy("seller_id", F.col("deal.lead_source").alias("lead_source")).agg(F.sum("price").alias("revenue"))
    returns = per_seller.groupBy("lead_source").agg(F.count("*").alias("n_selling_sellers"), F.sum("revenue").alias("revenue"))

    # A NULL source is a row of its own, so the parts are summed, not joined.
    columns = ["lead_source", "n_leads", "n_won", "mean_days_to_close", "n_selling_sellers", "revenue"]
    parts = totals.unionByName(closed, allowMissingColumns=True).unionByName(returns, allowMissingColumns=True).select(columns)
    merged = parts.groupBy("lead_source").agg(*[F.max(c).alias(c) for c in columns[1:]])
    n_won = F.coalesce("n_won", F.lit(0))
    return merged.select(
        "lead_source",
        "n_leads",
        n_won.alias("n_won"),
        (n_won / F.col("n_leads")).alias("won_share"),
        "mean_days_to_close",
        F.coalesce("n_selling_sellers", F.lit(0)).alias("n_selling_sellers"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )


def order_backlog_by_day(orders: DataFrame) -> DataFrame:
    """Open orders at the end of each day, from the first purchase to the latest.

    An order is open from the day of its purchase to the day before it reaches
    the customer; without a delivery time it stays open. It waits for its seller
    (``n_waiting``) until the carrier has it, and is then ``n_in_transit``.
    ``n_overdue`` counts open orders of either kind from the day of their
    estimate on. Canceled and unavailable orders are left out, since nothing says
    when they ended, but their purchases still count for the first and last day.

    Each order adds at most six changes to daily totals, and the running sums go
    over one row per day, so work does not grow with how long orders stay open.
    """
    day = {c: F.col(c).cast("date") for c in ("purchased_at", "delivered_to_carrier_at", "delivered_to_customer_at", "estimated_delivery_at")}
    bought, end = day["purchased_at"], F.coalesce(day["delivered_to_customer_at"], F.lit("9999-12-31").cast("date"))
    handed = F.greatest(bought, F.least(end, day["delivered_to_carrier_at"]))  # NULLs are passed over
    handed = F.when(day["delivered_to_carrier_at"].isNull(), end).otherwise(handed)
    late = F.when(day["estimated_delivery_at"].isNotNull(), F.greatest(bought, day["estimated_delivery_at"]))
    columns = ("n_waiting", "n_in_transit", "n_overdue")
    spans = F.array(*[
        F.struct(start.alias("start"), stop.alias("stop"), *[F.lit(int(c == name)).alias(c) for c in columns])
        for name, start, stop in zip(columns, (bought, handed, late), (handed, end, end))
    ])
    dated = orders.where(F.col("purchased_at").isNotNull())
    ended = F.coalesce(F.lower("order_status").isin("canceled", "unavailable"), F.lit(False))
    open_spans = dated.where(~ended).select(F.explode(spans).alias("span")).where("span.start < span.stop")
    change = F.explode(F.array(F.struct(F.col("span.start").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("span.stop").alias("day"), F.lit(-1).alias("sign"))))
    changes = open_spans.select("span", change.alias("change"))
    daily = changes.groupBy("change.day").agg(*[F.sum(F.col(f"span.{c}") * F.col("change.sign")).alias(c) for c in columns])
    bounds = dated.agg(F.min(bought).alias("first"), F.max(bought).alias("last")).where("first IS NOT NULL")
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")
    return calendar.join(daily, "day", "left").select(
        "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in columns]
    )


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in lower case, without accents and with single spaces; NULL stays NULL."""

    def plain(name: str) -> str:
        letters = unicodedata.normalize("NFD", " ".join(name.lower().split()))
        return "".join(c for c in letters if not unicodedata.category(c).startswith("M"))

    return names.map(plain, na_action="ignore")


def city_supply_and_demand(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """What each city's people buy and its sellers sell, whatever the spelling of its name.

    One row per state and city with a buyer or a seller. ``bought_locally`` is what its
    people buy from its own sellers. Sums are of prices, without freight, over
    orders of every status. Buyers and sellers without a state or city are left out.

    Sales are summed by the cities as written first, so names are brought into one
    form only once for each pair of spellings.
    """
    buyer_city = F.struct("state", "city").alias("buyer")
    seller_city = F.struct("state", "city").alias("seller")
    sold = (
        items.select("order_id", "seller_id", "price")
        .join(sellers.select("seller_id", seller_city), "seller_id", "left")
        .join(orders.select("order_id", "customer_id"), "order_id", "left")
        .join(customers.select("customer_id", buyer_city), "customer_id", "left")
        .groupBy("buyer", "seller")
        .agg(F.sum("price").cast(MONEY).alias("value"))
    )
    for side in ("buyer", "seller"):
        name = F.col(f"{side}.city")
        sold = sold.withColumn(f"{side}_state", F.col(f"{side}.state")).withColumn(f"{side}_city", plain_name(name))
    local = (F.col("buyer_state") == F.col("seller_state")) & (F.col("buyer_city") == F.col("seller_city"))

    def part(side: str, **amounts: Column) -> Column:
        zero = F.lit(0).cast(MONEY)
        values = [F.coalesce(amounts.get(c, zero), zero).alias(c) for c in ("bought", "sold", "bought_locally")]
        return F.struct(F.col(f"{side}_state").alias("state"), F.col(f"{side}_city").alias("city"), F.lit(0).cast("bigint").alias("n_sellers"), *values)

    value = F.col("value")
    parts = F.array(part("buyer", bought=value, bought_locally=F.when(local, value)), part("seller", sold=value))
    known = "state IS NOT NULL AND city IS NOT NULL"
    sales = sold.select(F.inline(parts)).where(known)
    places = customers.select("state", "city", F.lit(0).alias("seller")).unionAll(sellers.select("state", "city", F.lit(1)))
    places = places.where(known).groupBy("state", "city").agg(F.sum("seller").alias("n_sellers"))
    places = places.select("state", plain_name("city").alias("city"), "n_sellers")
    rows = sales.unionByName(places, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("bought", "sold", "bought_locally")]
    return rows.groupBy("state", "city").agg(F.sum("n_sellers").alias("n_sellers"), *sums)
