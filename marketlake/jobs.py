"""Job entry points: each takes a session and a raw folder and returns a DataFrame.

The raw folder holds one Parquet file per raw table (``order_headers``,
``buyers``, ``order_items``, ``order_payments``, ``order_reviews``,
``products``, ``sellers``, ``zip_geolocation``,
``marketing_qualified_leads``, ``closed_deals``, ``category_translation``).
Jobs that store tables write them under :func:`marketlake.session.warehouse_root`
and return what was stored, read back.

Reports, marts and checks over the order fact or the delivery mart read the
stored table. Its version carries the state of the raw files it was built from;
if that is no longer their state, or nothing is stored yet, the first job that
needs the table builds it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import customer, delivery, funnel, rollups
from marketlake.operators.customer import PERSON
from marketlake.operators.profile import column_profile
from marketlake.operators.quality import exact_duplicate_counts
from marketlake.operators.snapshot import snapshot_split, snapshot_summary
from marketlake.plans import companions, feature_history, forecast, marts, operations, reports, segments, staging, validation
from marketlake.plans.warehouse import Warehouse
from marketlake.schemas import RAW_TABLES
from marketlake.session import folder_tag, warehouse_root
from marketlake.sources.raw import raw_state, read_raw, read_raw_tables
from marketlake.sources.storage import read_table, table_tag, write_table


def _stg(spark: SparkSession, raw_dir: str, raw_name: str) -> DataFrame:
    fn, _ = staging.STAGING[raw_name]
    return fn(read_raw(spark, raw_dir, raw_name))


def build_order_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order fact over a raw folder, as a lazy plan (not stored)."""
    return marts.order_fact(
        _stg(spark, raw_dir, "order_items"),
        _stg(spark, raw_dir, "order_headers"),
        _stg(spark, raw_dir, "products"),
        _stg(spark, raw_dir, "buyers"),
        _stg(spark, raw_dir, "order_payments"),
        _stg(spark, raw_dir, "order_reviews"),
        _stg(spark, raw_dir, "sellers"),
    )


def build_delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The delivery-performance mart over a raw folder, as a lazy plan."""
    return marts.delivery_performance(
        _stg(spark, raw_dir, "order_headers"),
        _stg(spark, raw_dir, "order_items"),
        _stg(spark, raw_dir, "sellers"),
        _stg(spark, raw_dir, "buyers"),
        _stg(spark, raw_dir, "zip_geolocation"),
    )


def build_seller_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seller dimension over a raw folder, as a lazy plan."""
    return marts.seller_dimension(
        _stg(spark, raw_dir, "sellers"),
        _stg(spark, raw_dir, "marketing_qualified_leads"),
        _stg(spark, raw_dir, "closed_deals"),
    )


def build_product_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The product-features mart over a raw folder, as a lazy plan."""
    return marts.product_features(
        _stg(spark, raw_dir, "products"), _stg(spark, raw_dir, "category_translation")
    )


def _store(spark: SparkSession, raw_dir: str, name: str, df: DataFrame, tag: str = "") -> DataFrame:
    path = f"{warehouse_root(spark, raw_dir)}/marts/{name}"
    write_table(df, path, tag=tag)
    return read_table(spark, path)


def _current(spark: SparkSession, raw_dir: str, name: str, build: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """The stored mart, built first if the raw files have changed since."""
    path, state = f"{warehouse_root(spark, raw_dir)}/marts/{name}", raw_state(spark, raw_dir)
    if table_tag(spark, path) == state:
        return read_table(spark, path)
    return _store(spark, raw_dir, name, build(spark, raw_dir), state)


def current_order_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored order fact of the raw folder as it stands."""
    return _current(spark, raw_dir, "order_fact", build_order_fact)


def current_delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored delivery-performance mart of the raw folder as it stands."""
    return _current(spark, raw_dir, "delivery_performance", build_delivery_performance)


# ---------------------------------------------------------------- staging


def stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged orders."""
    return _stg(spark, raw_dir, "order_headers")


def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged buyers."""
    return _stg(spark, raw_dir, "buyers")


def stg_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged order items."""
    return _stg(spark, raw_dir, "order_items")


def stg_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged payments."""
    return _stg(spark, raw_dir, "order_payments")


def stg_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged reviews."""
    return _stg(spark, raw_dir, "order_reviews")


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged products."""
    return _stg(spark, raw_dir, "products")


def stg_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged sellers."""
    return _stg(spark, raw_dir, "sellers")


def stg_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged coordinate samples."""
    return _stg(spark, raw_dir, "zip_geolocation")


def stg_marketing_qualified_leads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged leads."""
    return _stg(spark, raw_dir, "marketing_qualified_leads")


def stg_closed_deals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged won deals."""
    return _stg(spark, raw_dir, "closed_deals")


def stg_product_category_name_translation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged category translation."""
    return _stg(spark, raw_dir, "category_translation")


# ---------------------------------------------------------------- rollups and features


def payment_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order: payment total, largest installment count, greatest type."""
    return rollups.payment_rollup(_stg(spark, raw_dir, "order_payments"))


def basket_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order and seller: item rows, summed price and freight."""
    return rollups.basket_rollup(_stg(spark, raw_dir, "order_items"))


def zip_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean coordinate per zip prefix."""
    return rollups.zip_centroids(_stg(spark, raw_dir, "zip_geolocation"))


def seller_customer_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Great-circle distance between seller and buyer zip centroids per order item."""
    from marketlake.plans.geography import item_distances

    return item_distances(
        _stg(spark, raw_dir, "order_items"),
        _stg(spark, raw_dir, "order_headers"),
        _stg(spark, raw_dir, "buyers"),
        _stg(spark, raw_dir, "sellers"),
        _stg(spark, raw_dir, "zip_geolocation"),
    )


def delivery_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order: delivery durations and late flags."""
    return delivery.delivery_metrics(_stg(spark, raw_dir, "order_headers"))


def purchase_calendar_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order: purchase day of week (Sunday 0) and month."""
    return delivery.calendar_features(_stg(spark, raw_dir, "order_headers").select("order_id", "purchased_at")).select(
        "order_id", "purchase_day_of_week", "purchase_month"
    )


def snapshot_cutoff(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The training cutoff, label window end and fact rows on each side."""
    return snapshot_summary(current_order_fact(spark, raw_dir))


def rfm_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per person: recency, frequency and monetary value before the cutoff, per order."""
    history, _, cutoff, _ = snapshot_split(current_order_fact(spark, raw_dir))
    return customer.rfm(history, cutoff, per_order=True)


def review_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per person before the cutoff: mean score and latest-row low-score flag."""
    history, _, _, _ = snapshot_split(current_order_fact(spark, raw_dir))
    return customer.review_features(history)


def category_affinity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per person before the cutoff: distinct categories and the favourite."""
    history, _, _, _ = snapshot_split(current_order_fact(spark, raw_dir))
    return customer.category_affinity(history)


def future_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per person with history: six-month revenue and came-back flag."""
    history, label_window, _, _ = snapshot_split(current_order_fact(spark, raw_dir))
    people = history.select(PERSON).distinct()
    return customer.future_labels(people, label_window).select(PERSON, "future_6m_revenue", "will_return_in_6m")


def marketing_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every lead with its won deal, if any."""
    return funnel.marketing_funnel(
        _stg(spark, raw_dir, "marketing_qualified_leads"), _stg(spark, raw_dir, "closed_deals")
    )


# ---------------------------------------------------------------- marts (stored)


def order_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the order fact; returns the stored table."""
    state = raw_state(spark, raw_dir)
    return _store(spark, raw_dir, "order_fact", build_order_fact(spark, raw_dir), state)


def delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the delivery-performance mart."""
    state = raw_state(spark, raw_dir)
    return _store(spark, raw_dir, "delivery_performance", build_delivery_performance(spark, raw_dir), state)


def customer_lifetime_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the lifetime-value training set."""
    return _store(
        spark, raw_dir, "customer_lifetime_value",
        marts.customer_lifetime_value(current_order_fact(spark, raw_dir)),
    )


def customer_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the repeat-purchase training set."""
    return _store(
        spark, raw_dir, "customer_features", marts.customer_features(current_order_fact(spark, raw_dir))
    )


def seller_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the seller dimension."""
    return _store(spark, raw_dir, "seller_dimension", build_seller_dimension(spark, raw_dir))


def product_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the product-features mart."""
    return _store(spark, raw_dir, "product_features", build_product_features(spark, raw_dir))


def user_item_interactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the distinct person-product pairs."""
    return _store(
        spark, raw_dir, "user_item_interactions",
        marts.user_item_interactions(current_order_fact(spark, raw_dir)),
    )


# ---------------------------------------------------------------- segments


def customer_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """People in five clusters by recency, frequency and spending; stores the centres."""
    root = f"{warehouse_root(spark, raw_dir)}/segments"
    write_table(segments.person_values(current_order_fact(spark, raw_dir)), f"{root}/people")
    people = read_table(spark, f"{root}/people")
    write_table(segments.fit_clusters(people), f"{root}/centres")
    return segments.assign_clusters(people, read_table(spark, f"{root}/centres"))


def customer_feature_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer features and return labels at every month start; stored with the
    daily totals from which later months are added."""
    path = f"{warehouse_root(spark, raw_dir)}/feature_history/{raw_state(spark, raw_dir)}"
    return feature_history.add_months_of_purchases(current_order_fact(spark, raw_dir), path)


# ---------------------------------------------------------------- reports


def average_order_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean payment total per order."""
    return reports.average_order_value(current_order_fact(spark, raw_dir))


def customer_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top ten buyer states by distinct people."""
    return reports.customer_distribution(current_order_fact(spark, raw_dir))


def monthly_revenue_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item revenue per ``yyyy-MM`` purchase month."""
    return reports.monthly_revenue_text(current_order_fact(spark, raw_dir))


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item revenue per first-of-month purchase date."""
    return reports.monthly_revenue(current_order_fact(spark, raw_dir))


def revenue_by_payment_method(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per primary payment type, summed over fact rows."""
    return reports.revenue_by_payment_method(current_order_fact(spark, raw_dir))


def revenue_by_payment_method_per_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per primary payment type, each order counted once."""
    return reports.revenue_by_payment_method(current_order_fact(spark, raw_dir), per_order=True)


def revenue_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top ten buyer states by revenue summed over fact rows."""
    return reports.revenue_by_state(current_order_fact(spark, raw_dir))


def revenue_by_state_per_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top ten buyer states by revenue, each order counted once."""
    return reports.revenue_by_state(current_order_fact(spark, raw_dir), per_order=True)


def top_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top ten people by spending."""
    return reports.top_customers(current_order_fact(spark, raw_dir))


def late_delivery_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reviewed orders and mean score, late versus on time."""
    return reports.late_delivery_impact(current_order_fact(spark, raw_dir))


def category_review_extremes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five best and five worst categories by mean review score."""
    return reports.category_review_extremes(current_order_fact(spark, raw_dir))


def category_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item revenue per English category and purchase month."""
    return reports.category_monthly_revenue(
        current_order_fact(spark, raw_dir), build_product_features(spark, raw_dir)
    )


def seller_delivery_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: delivery statistics with the acquisition source."""
    return reports.seller_delivery_scorecard(
        current_delivery_performance(spark, raw_dir), build_seller_dimension(spark, raw_dir)
    )


def seller_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items sold, item revenue, freight and orders per seller and purchase month."""
    return reports.seller_monthly_revenue(_stg(spark, raw_dir, "order_items"), _stg(spark, raw_dir, "order_headers"))


def cohort_repeat_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """People per first-purchase month and how many bought again within 1, 3 and 6 months."""
    return reports.cohort_repeat_rate(_stg(spark, raw_dir, "order_headers"), _stg(spark, raw_dir, "buyers"))


def review_answer_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reviews, mean answer hours and answers within 48 hours per creation month and score."""
    return reports.review_answer_time(_stg(spark, raw_dir, "order_reviews"))


def freight_share_by_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items, item revenue, freight and freight share per seller state, buyer state and month."""
    return reports.freight_share_by_route(
        _stg(spark, raw_dir, "order_items"),
        _stg(spark, raw_dir, "order_headers"),
        _stg(spark, raw_dir, "buyers"),
        _stg(spark, raw_dir, "sellers"),
    )


def installment_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, payment value and value share by payment type and installments per month."""
    return reports.installment_mix(_stg(spark, raw_dir, "order_payments"), _stg(spark, raw_dir, "order_headers"))


def seller_activity_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: sale months, revenue, longest gap and whether sales have lapsed."""
    return reports.seller_activity_gaps(_stg(spark, raw_dir, "order_items"), _stg(spark, raw_dir, "order_headers"))


def route_delivery_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late share, distance and transit time per state-to-state route."""
    return reports.route_delivery_summary(current_delivery_performance(spark, raw_dir))


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order's items plus freight against what was paid for it."""
    return operations.payment_reconciliation(
        _stg(spark, raw_dir, "order_headers"), _stg(spark, raw_dir, "order_items"), _stg(spark, raw_dir, "order_payments")
    )


def category_delivery_lateness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late share and mean delay in days per product category and purchase month."""
    return operations.category_delivery_lateness(
        _stg(spark, raw_dir, "order_headers"), _stg(spark, raw_dir, "order_items"), _stg(spark, raw_dir, "products")
    )


def category_cross_sell(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of categories that the same people buy, and their lift over chance."""
    return operations.category_cross_sell(
        _stg(spark, raw_dir, "order_headers"),
        _stg(spark, raw_dir, "order_items"),
        _stg(spark, raw_dir, "buyers"),
        _stg(spark, raw_dir, "products"),
    )


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each product the ten products most often bought in the same order; stored
    in order of product id, so that a lookup reads few files."""
    path = f"{warehouse_root(spark, raw_dir)}/marts/products_bought_together"
    found = companions.bought_together(_stg(spark, raw_dir, "order_items"))
    write_table(found.repartitionByRange("product_id").sortWithinPartitions("product_id", "rank"), path)
    return read_table(spark, path)


def low_review_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Words that stand out in the messages of low-scored reviews, per product category."""
    return operations.low_review_terms(
        _stg(spark, raw_dir, "order_reviews"), _stg(spark, raw_dir, "order_items"), _stg(spark, raw_dir, "products")
    )


def lead_channel_return(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Leads, won deals and later sales of the sellers won, per lead source."""
    return operations.lead_channel_return(
        _stg(spark, raw_dir, "marketing_qualified_leads"),
        _stg(spark, raw_dir, "closed_deals"),
        _stg(spark, raw_dir, "order_items"),
        _stg(spark, raw_dir, "order_headers"),
    )


def order_backlog_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders waiting, in transit and overdue at the end of each day."""
    return operations.order_backlog_by_day(_stg(spark, raw_dir, "order_headers"))


def city_supply_and_demand(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each city's people buy and its sellers sell, spellings merged."""
    return operations.city_supply_and_demand(
        _stg(spark, raw_dir, "order_items"),
        _stg(spark, raw_dir, "order_headers"),
        _stg(spark, raw_dir, "buyers"),
        _stg(spark, raw_dir, "sellers"),
    )


def category_sales_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units per product category forecast for eight weeks, with a trial on the eight before; stored."""
    weekly = forecast.weekly_units(
        _stg(spark, raw_dir, "order_items"), _stg(spark, raw_dir, "order_headers"), _stg(spark, raw_dir, "products")
    )
    root = f"{warehouse_root(spark, raw_dir)}/forecasts"
    write_table(weekly, f"{root}/weekly_units")
    write_table(forecast.forecast_units(read_table(spark, f"{root}/weekly_units")), f"{root}/category_sales")
    return read_table(spark, f"{root}/category_sales")


# ---------------------------------------------------------------- quality


def raw_column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counts, distinct values, extremes and text lengths of every raw column."""
    return column_profile(read_raw_tables(spark, raw_dir))


def fact_null_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order fact rows with a NULL required key."""
    return validation.fact_null_keys(current_order_fact(spark, raw_dir))


def fact_duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order fact (order_id, order_item_id) keys on more than one row."""
    return validation.fact_duplicate_keys(current_order_fact(spark, raw_dir))


def fact_orphan_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order fact order and product ids without a parent row."""
    return validation.fact_orphan_keys(
        current_order_fact(spark, raw_dir),
        read_raw(spark, raw_dir, "order_headers"),
        read_raw(spark, raw_dir, "products"),
    )


def fact_data_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The six declared tests of the order fact."""
    return validation.fact_data_tests(
        current_order_fact(spark, raw_dir),
        read_raw(spark, raw_dir, "order_headers"),
        read_raw(spark, raw_dir, "products"),
    )


def raw_key_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key, not-NULL and relationship checks over the raw tables."""
    return validation.raw_key_checks(read_raw_tables(spark, raw_dir))


def raw_exact_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw table: row count, distinct rows and exact repeats."""
    return exact_duplicate_counts(read_raw_tables(spark, raw_dir))


def approval_time_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine raw orders with unreadable approval text; returns the side table."""
    path = f"{warehouse_root(spark, raw_dir)}/quarantine/order_headers_approval"
    validation.quarantine_unreadable_approvals(read_raw(spark, raw_dir, "order_headers"), path)
    return read_table(spark, path)


def validation_history(spark: SparkSession, raw_dir: str, suffix: str = "raw_orders") -> DataFrame:
    """Run the raw checks that involve order headers and append them to the history."""
    raw = read_raw_tables(spark, raw_dir)
    results = validation.raw_key_checks(raw, involving="order_headers")
    run_at = dt.datetime.now().replace(microsecond=0)
    return validation.record_validation(
        spark,
        results,
        f"{warehouse_root(spark, raw_dir)}/validation/history",
        validation.run_name_for(run_at, suffix),
        run_at,
    )


def raw_orders_checkpoint(spark: SparkSession, raw_dir: str, suffix: str = "raw_orders") -> DataFrame:
    """Validate raw orders against their (empty) expectation suite and keep the result."""
    run_at = dt.datetime.now().replace(microsecond=0)
    result = validation.validate_expectations(
        read_raw(spark, raw_dir, "order_headers"),
        "order_headers",
        validation.run_name_for(run_at, suffix),
    )
    return validation.checkpoint_history(
        spark, result, f"{warehouse_root(spark, raw_dir)}/validation/checkpoints"
    )


# ---------------------------------------------------------------- loads and builds


def raw_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the folder's raw tables into the warehouse's raw namespace."""
    from marketlake.sources.ingest import ingest_folder

    target = f"{warehouse_root(spark, raw_dir)}/raw"
    return ingest_folder(spark, raw_dir, target, tables=RAW_TABLES, namespace=f"raw_{folder_tag(raw_dir)}")


def warehouse_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store all seven marts from the raw tables."""
    warehouse = Warehouse(spark, warehouse_root(spark, raw_dir), f"analytics_{folder_tag(raw_dir)}")
    state = raw_state(spark, raw_dir)
    return warehouse.build(read_raw_tables(spark, raw_dir), tag=state)


# ---------------------------------------------------------------- approximate


def approx_customer_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct people per buyer state, for very large facts."""
    from marketlake.operators.sketches import approx_distinct_by

    fact = current_order_fact(spark, raw_dir)
    return approx_distinct_by(fact, "state", PERSON).select(
        "state", F.col("approx_distinct").cast("bigint").alias("approx_customers")
    )


def delivery_days_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of days to delivery per buyer state."""
    from marketlake.operators.sketches import approx_quantiles_by

    orders = _stg(spark, raw_dir, "order_headers").where(F.col("delivered_to_customer_at").isNotNull())
    per_order = orders.select(
        "customer_id",
        F.datediff(F.col("delivered_to_customer_at").cast("date"), F.col("purchased_at").cast("date")).alias(
            "days_to_delivery"
        ),
    ).join(_stg(spark, raw_dir, "buyers").select("customer_id", "state"), on="customer_id", how="left")
    q = approx_quantiles_by(
        per_order, "state", "days_to_delivery", [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"]
    )
    return q.select(
        "state",
        F.col("n").alias("n_orders"),
        *[F.col(c).cast("int").alias(c) for c in ("p25", "p50", "p75", "p90")],
    )


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Most sold products by units, found in one pass over all items."""
    from marketlake.operators.sketches import frequent_items

    top = frequent_items(_stg(spark, raw_dir, "order_items"), "product_id", k=20)
    return top.select(F.col("item").alias("product_id"), F.col("approx_count").alias("approx_units"))
