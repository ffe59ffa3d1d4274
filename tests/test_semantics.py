"""Hand-computed cases for the subtle rules of the fact, marts and reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import buyer, fact_of, item, order, payment, raw_frame, raw_tables, review, ts
from marketlake.functions import haversine_km
from marketlake.operators.delivery import delivery_metrics
from marketlake.operators.quality import exact_duplicate_counts
from marketlake.operators.rollups import basket_rollup, payment_rollup
from marketlake.plans import marts, reports, staging, validation


def base_order_tables(spark, reviews):
    """One order: three units at 21.33 with 15.10 freight each, one payment of 109.29."""
    return raw_tables(
        spark,
        order_headers=[order("o1")],
        buyers=[buyer("c1", "u1")],
        order_items=[item("o1", n) for n in (1, 2, 3)],
        order_payments=[payment("o1", 1, "109.29")],
        order_reviews=reviews,
        products=[{"product_id": "p1", "product_category_name": "cama"}],
        sellers=[{"seller_id": "s1", "seller_zip_code_prefix": 1037, "seller_city": "x", "seller_state": "SP"}],
    )


def test_basket_of_three_units(spark):
    raw = base_order_tables(spark, [])
    row = basket_rollup(staging.stg_order_items(raw["order_items"])).collect()[0]
    assert (row.number_of_items, row.total_price, row.total_freight_value) == (3, Decimal("63.99"), Decimal("45.30"))


def test_two_reviews_double_the_fact_rows(spark):
    raw = base_order_tables(spark, [review("r1", "o1", 5), review("r2", "o1", 3)])
    fact = fact_of(raw)
    assert fact.count() == 6
    assert reports.monthly_revenue(fact).collect()[0].monthly_revenue == Decimal("127.98")
    assert validation.fact_duplicate_keys(fact).count() == 3


def test_payment_total_repeats_per_row_unless_per_order(spark):
    raw = base_order_tables(spark, [review("r1", "o1", 4)])
    fact = fact_of(raw)
    assert reports.top_customers(fact).collect()[0].total_spent == Decimal("109.29")
    assert reports.revenue_by_state(fact).collect()[0].total_revenue == Decimal("327.87")
    assert reports.revenue_by_state(fact, per_order=True).collect()[0].total_revenue == Decimal("109.29")
    assert reports.revenue_by_payment_method(fact).collect()[0].total_revenue == Decimal("327.87")
    assert reports.average_order_value(fact).collect()[0].average_order_value == pytest.approx(109.29)


def test_primary_payment_type_is_the_greatest_text(spark):
    payments = raw_frame(
        spark,
        "order_payments",
        [payment("o1", 1, "10.00", "credit_card"), payment("o1", 2, "10.00", "credit_card"),
         payment("o1", 3, "5.00", "voucher", 3), payment("o1", 3, "5.00", "voucher", 3)],
    )
    row = payment_rollup(staging.stg_order_payments(payments)).collect()[0]
    # The exact repeat of the voucher row counts.
    assert (row.primary_payment_type, row.total_payment_value, row.max_payment_installments) == (
        "voucher", Decimal("30.00"), 3)


def test_lateness_in_fact_and_metrics(spark):
    orders = [
        order("late", delivered="2018-01-10 12:00:00", estimate="2018-01-10 00:00:00"),
        order("undelivered", delivered=None, carrier=None),
        order("no_estimate", estimate=None),
    ]
    raw = raw_tables(
        spark,
        order_headers=orders,
        order_items=[item(o["order_id"], 1) for o in orders],
        buyers=[buyer("c1", "u1")],
    )
    fact = {r.order_id: r.is_late for r in fact_of(raw).collect()}
    assert fact == {"late": True, "undelivered": False, "no_estimate": False}
    metrics = {r.order_id: r.is_late for r in delivery_metrics(staging.stg_orders(raw["order_headers"])).collect()}
    assert metrics == {"late": True, "undelivered": None, "no_estimate": None}


def test_null_total_heads_the_top_customers(spark):
    raw = raw_tables(
        spark,
        order_headers=[order("o1", "c1"), order("o2", "c2"), order("o3", "c3")],
        buyers=[buyer("c1", "u1"), buyer("c2", "u2"), buyer("c3", "u3")],
        order_items=[item("o1", 1), item("o2", 1), item("o3", 1)],
        order_payments=[payment("o1", 1, "50.00"), payment("o2", 1, "20.00")],
    )
    rows = [(r.customer_unique_id, r.total_spent) for r in reports.top_customers(fact_of(raw)).collect()]
    assert rows == [("u3", None), ("u1", Decimal("50.00")), ("u2", Decimal("20.00"))]


def snapshot_tables(spark):
    """Latest purchase 2018-08-31 10:00; others on Feb 28 at 09:00 and 10:00 and Aug 28 10:00."""
    times = {"o_latest": "2018-08-31 10:00:00", "o_0900": "2018-02-28 09:00:00",
             "o_1000": "2018-02-28 10:00:00", "o_aug": "2018-08-28 10:00:00"}
    return raw_tables(
        spark,
        order_headers=[order(o, "c1", purchased=t) for o, t in times.items()],
        buyers=[buyer("c1", "u1")],
        order_items=[item(o, 1) for o in times],
        order_payments=[payment(o, 1, "10.00") for o in times],
    )


def test_cutoff_clamps_to_month_end_and_window_is_half_open(spark):
    fact = fact_of(snapshot_tables(spark))
    from marketlake.operators.snapshot import snapshot_summary

    row = snapshot_summary(fact).collect()[0]
    assert row.cutoff == ts("2018-02-28 10:00:00")
    assert row.window_end == ts("2018-08-28 10:00:00")
    assert (row.history_rows, row.label_rows) == (1, 1)
    clv = marts.customer_lifetime_value(fact).collect()
    assert [(r.recency, r.frequency, r.monetary, r.future_6m_revenue) for r in clv] == [
        (0, 1, Decimal("10.00"), Decimal("10.00"))]


def test_latest_review_and_favourite_category_ties(spark):
    orders = [order("o1", "c1", purchased="2018-01-01 10:00:00"), order("o2", "c1", purchased="2018-01-02 10:00:00"),
              order("o_late", "c1", purchased="2018-12-01 10:00:00")]
    raw = raw_tables(
        spark,
        order_headers=orders,
        buyers=[buyer("c1", "u1")],
        order_items=[item("o1", 1, product="pb"), item("o2", 1, product="pa"), item("o_late", 1, product="pa")],
        order_reviews=[review("r1", "o2", 1), review("r2", "o2", 5)],
        products=[{"product_id": "pa", "product_category_name": "a"}, {"product_id": "pb", "product_category_name": "b"}],
    )
    rows = marts.customer_features(fact_of(raw)).collect()
    assert len(rows) == 1
    r = rows[0]
    # Latest order o2 has scores 1 and 5: the lower score comes first, so the flag is 1.
    assert r.last_order_low_review_flag == 1
    # a: one row on Jan 2 (twice, two reviews) vs b: one row on Jan 1.
    assert r.most_frequent_product_category == "a"
    assert r.number_of_unique_product_categories == 2


def test_category_tie_goes_to_later_purchase_then_smaller_name(spark):
    from marketlake.operators.customer import category_affinity

    history = spark.createDataFrame(
        [("u1", "b", ts("2018-01-02 00:00:00")), ("u1", "a", ts("2018-01-01 00:00:00")),
         ("u2", "z", ts("2018-01-01 00:00:00")), ("u2", "y", ts("2018-01-01 00:00:00"))],
        "customer_unique_id string, product_category string, purchased_at timestamp_ntz",
    )
    picks = {r.customer_unique_id: r.most_frequent_product_category for r in category_affinity(history).collect()}
    assert picks == {"u1": "b", "u2": "y"}


def test_unknown_buyer_forms_one_null_person_with_zero_labels(spark):
    times = {"h1": "2018-01-01 10:00:00", "h2": "2018-02-01 10:00:00", "f1": "2018-08-01 10:00:00",
             "last": "2018-12-31 10:00:00"}
    raw = raw_tables(
        spark,
        order_headers=[order(o, "missing", purchased=t) for o, t in times.items()],
        order_items=[item(o, 1) for o in times],
        order_payments=[payment(o, 1, "5.00") for o in times],
    )
    rows = marts.customer_features(fact_of(raw)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.customer_unique_id is None and r.will_return_in_6m == 0
    assert r.most_frequent_product_category is None and r.number_of_unique_product_categories is None
    assert marts.customer_lifetime_value(fact_of(raw)).collect()[0].future_6m_revenue == Decimal("0.00")


def test_handling_days_are_calendar_days_and_may_be_negative(spark):
    orders = raw_frame(
        spark,
        "order_headers",
        [order("fwd", approved="2018-01-01 23:59:00", carrier="2018-01-02 00:01:00"),
         order("back", approved="2018-01-02 00:01:00", carrier="2018-01-01 23:59:00")],
    )
    got = {r.order_id: r.seller_handling_days for r in delivery_metrics(staging.stg_orders(orders)).collect()}
    assert got == {"fwd": 1, "back": -1}


def test_sunday_is_day_zero_and_month_text(spark):
    raw = raw_tables(spark, order_headers=[order("o1", purchased="2018-01-07 23:00:00")],
                     order_items=[item("o1", 1)])
    from marketlake.operators.delivery import calendar_features

    row = calendar_features(staging.stg_orders(raw["order_headers"])).collect()[0]
    assert (row.purchase_day_of_week, row.purchase_month) == (0, 1)
    assert reports.monthly_revenue_text(fact_of(raw)).collect()[0].sales_month == "2018-01"


def test_haversine(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0), (None, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0)],
        "a double, b double, c double, d double",
    )
    got = [r.km for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km")).collect()]
    assert got[0] == pytest.approx(111.194927, abs=1e-5)
    assert got[1] == pytest.approx(0.0)
    assert got[2] is None
    assert got[3] == pytest.approx(20015.0868, abs=1e-3)


def test_order_without_items_gets_one_delivery_row_with_null_basket(spark):
    raw = raw_tables(
        spark,
        order_headers=[order("empty"), order("two_sellers")],
        buyers=[buyer("c1", "u1")],
        order_items=[item("two_sellers", 1, seller="s1"), item("two_sellers", 2, seller="s2")],
        sellers=[{"seller_id": "s1", "seller_zip_code_prefix": 1, "seller_city": "a", "seller_state": "SP"},
                 {"seller_id": "s2", "seller_zip_code_prefix": 2, "seller_city": "b", "seller_state": "RJ"}],
    )
    s = staging.stage_all(raw)
    perf = marts.delivery_performance(
        s["stg_orders"], s["stg_order_items"], s["stg_sellers"], s["stg_customers"], s["stg_geolocation"]
    ).collect()
    by_order = {}
    for r in perf:
        by_order.setdefault(r.order_id, []).append(r)
    assert len(by_order["empty"]) == 1 and by_order["empty"][0].seller_id is None
    assert by_order["empty"][0].number_of_items is None
    assert sorted(r.seller_id for r in by_order["two_sellers"]) == ["s1", "s2"]
    assert fact_of(raw).where("order_id = 'empty'").count() == 0


def test_seller_dimension_rows(spark):
    sellers = [{"seller_id": s, "seller_city": "x", "seller_state": "SP", "seller_zip_code_prefix": 1}
               for s in ("no_deal", "two_deals")]
    leads = [{"mql_id": m, "first_contact_date": ts("2018-01-01 00:00:00"), "landing_page_id": "lp", "origin": "social"}
             for m in ("m1", "m2", "m_lonely")]
    deals = [{"mql_id": "m1", "seller_id": "two_deals", "won_date": ts("2018-01-05 15:00:00"), "sdr_id": "a", "sr_id": "b"},
             {"mql_id": "m2", "seller_id": "two_deals", "won_date": ts("2017-12-30 15:00:00"), "sdr_id": "a", "sr_id": "b"},
             {"mql_id": "m_orphan", "seller_id": "no_deal", "won_date": ts("2018-01-05 00:00:00"), "sdr_id": "a", "sr_id": "b"}]
    raw = raw_tables(spark, sellers=sellers, marketing_qualified_leads=leads, closed_deals=deals)
    s = staging.stage_all(raw)
    rows = marts.seller_dimension(s["stg_sellers"], s["stg_marketing_qualified_leads"], s["stg_closed_deals"]).collect()
    by_seller = {}
    for r in rows:
        by_seller.setdefault(r.seller_id, []).append(r)
    assert len(by_seller["no_deal"]) == 1 and by_seller["no_deal"][0].lead_source is None
    assert sorted(r.days_from_lead_to_close for r in by_seller["two_deals"]) == [-2, 4]


def test_untranslated_category_is_null_in_product_features(spark):
    raw = raw_tables(
        spark,
        products=[{"product_id": "p1", "product_category_name": "cama"}, {"product_id": "p2", "product_category_name": "nova"},
                  {"product_id": "p3"}],
        category_translation=[{"product_category_name": "cama", "product_category_name_english": "bed"}],
    )
    s = staging.stage_all(raw)
    got = {r.product_id: r.product_category for r in marts.product_features(
        s["stg_products"], s["stg_product_category_name_translation"]).collect()}
    assert got == {"p1": "bed", "p2": None, "p3": None}


def test_null_and_orphan_product_checks(spark):
    raw = raw_tables(
        spark,
        order_headers=[order("o1")],
        order_items=[{**item("o1", 1), "product_id": None}, item("o1", 2, product="ghost")],
        products=[{"product_id": "p1"}],
    )
    fact = fact_of(raw)
    nulls = validation.fact_null_keys(fact).collect()
    assert [(r.column_name, r.order_item_id) for r in nulls] == [("product_id", 1)]
    orphans = validation.fact_orphan_keys(fact, raw["order_headers"], raw["products"]).collect()
    assert [(r.relationship, r.key_value, r.n_rows) for r in orphans] == [("product_id", "ghost", 1)]
    tests = {r.test_name: (r.failures, r.status) for r in validation.fact_data_tests(
        fact, raw["order_headers"], raw["products"]).collect()}
    assert tests["not_null_product_id"] == (1, "fail")
    assert tests["relationships_product_id"] == (1, "fail")
    assert tests["relationships_order_id"] == (0, "pass")


def test_category_extremes_weigh_rows_and_count_unreviewed_orders(spark):
    raw = raw_tables(
        spark,
        order_headers=[order("big"), order("small"), order("none")],
        order_items=[item("big", n) for n in (1, 2, 3)] + [item("small", 1), item("none", 1)],
        order_reviews=[review("r1", "big", 5), review("r2", "small", 1)],
        products=[{"product_id": "p1", "product_category_name": "cama"}],
    )
    rows = reports.category_review_extremes(fact_of(raw)).collect()
    # One category appears in both lists.
    assert [(r.product_category, r.average_review_score, r.number_of_reviews) for r in rows] == [
        ("cama", 4.0, 3), ("cama", 4.0, 3)]


def test_empty_fact(spark):
    fact = fact_of(raw_tables(spark))
    assert reports.average_order_value(fact).collect()[0].average_order_value is None
    assert reports.monthly_revenue(fact).count() == 0
    assert marts.customer_features(fact).count() == 0
    assert marts.user_item_interactions(fact).count() == 0


def test_payment_total_once_in_lifetime_value_but_per_row_in_customer_features(spark):
    # The base order (three units, one review, 109.29 paid) lies before the cutoff;
    # a later order of another person sets the cutoff.
    raw = raw_tables(
        spark,
        order_headers=[order("o1", "c1", purchased="2018-01-07 10:00:00"),
                       order("late", "c2", purchased="2018-12-31 10:00:00")],
        buyers=[buyer("c1", "u1"), buyer("c2", "u2")],
        order_items=[item("o1", n) for n in (1, 2, 3)] + [item("late", 1)],
        order_payments=[payment("o1", 1, "109.29"), payment("late", 1, "5.00")],
        order_reviews=[review("r1", "o1", 4)],
    )
    fact = fact_of(raw)
    clv = {r.customer_unique_id: r.monetary for r in marts.customer_lifetime_value(fact).collect()}
    features = {r.customer_unique_id: r.monetary for r in marts.customer_features(fact).collect()}
    assert clv == {"u1": Decimal("109.29")}
    assert features == {"u1": Decimal("327.87")}


def test_cancelled_orders_count_in_item_revenue(spark):
    raw = raw_tables(
        spark,
        order_headers=[order("o1", status="canceled", delivered=None, carrier=None)],
        order_items=[item("o1", 1, price="10.00", freight="2.00")],
    )
    row = reports.monthly_revenue(fact_of(raw)).collect()[0]
    assert row.monthly_revenue == Decimal("10.00")


def test_times_a_microsecond_apart_are_different_rows(spark):
    times = ["2018-01-01 00:00:00.000001", "2018-01-01 00:00:00.000002"] * 2
    df = spark.createDataFrame([(t,) for t in times], "t string")
    for kind in ("timestamp", "timestamp_ntz"):
        row = exact_duplicate_counts({"made_up": df.select(F.col("t").cast(kind))}).first()
        assert (row.row_count, row.distinct_rows, row.repeated_rows) == (4, 2, 2)
