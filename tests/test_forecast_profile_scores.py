"""Sales forecasts, column profiles, order backlog, merged city names and repeat-purchase scores."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from builders import buyer, item, order, raw_tables
from marketlake import jobs
from marketlake.operators.profile import column_profile
from marketlake.plans import learning, operations
from marketlake.plans.forecast import forecast_units
from marketlake.plans.staging import stage_all
from marketlake.schemas import RAW_TABLES


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_are_about_as_good_as_the_recent_mean_or_better(spark, data_root, scale):
    rows = jobs.category_sales_forecast(spark, f"{data_root}/{scale}").collect()
    assert len({(r.product_category, r.week_start) for r in rows}) == len(rows)
    assert all(r.week_start.weekday() == 0 and 0 <= r.forecast < float("inf") for r in rows)
    trial = [r for r in rows if r.units is not None]
    weeks = sorted({r.week_start for r in rows})
    assert len(weeks) == 16 and {r.week_start for r in trial} == set(weeks[:8])
    con = duckdb.connect()
    sold = con.execute(f"""
        SELECT product_category_name, CAST(date_trunc('week', order_purchase_timestamp) AS DATE), count(*)
        FROM '{data_root}/{scale}/order_items.parquet' JOIN '{data_root}/{scale}/order_headers.parquet' USING (order_id)
        LEFT JOIN '{data_root}/{scale}/products.parquet' USING (product_id) GROUP BY ALL""").fetchall()
    units = {(category, week): n for category, week, n in sold}
    assert {r.product_category for r in trial} == {c for c, w in units if w < weeks[0]}
    assert all(r.units == units.get((r.product_category, r.week_start), 0) for r in trial)
    recent = {c: sum(units.get((c, weeks[0] - dt.timedelta(weeks=i)), 0) for i in range(1, 9)) / 8 for c, _ in units}
    error = sum(abs(r.units - r.forecast) for r in trial)
    assert error <= 1.05 * sum(abs(r.units - recent[r.product_category]) for r in trial)


def test_forecasts_of_little_history(spark):
    schema, monday = "product_category string, week date, units bigint", dt.date(2018, 9, 3)
    assert forecast_units(spark.createDataFrame([], schema)).count() == 0
    rows = forecast_units(spark.createDataFrame([(None, monday - dt.timedelta(weeks=1), 16), ("new", monday, 5)], schema)).collect()
    assert [(r.product_category, r.units, r.forecast) for r in rows] == [(None, None, 2.0)] * 8


def test_profile_matches_each_column_counted_alone(spark, data_root):
    folder, con = f"{data_root}/odd", duckdb.connect()
    found = {(r.table_name, r.column_name): r for r in jobs.raw_column_profile(spark, folder).collect()}
    columns = 0
    for table in RAW_TABLES:
        source = f"'{folder}/{table}.parquet'"
        for name, kind, *_ in con.execute(f"DESCRIBE SELECT * FROM {source}").fetchall():
            row, columns = found[table, name], columns + 1
            counts = con.execute(f'SELECT count(*), count(*) - count("{name}"), count(DISTINCT "{name}") FROM {source}').fetchone()
            assert (row.n_rows, row.n_missing, row.n_distinct) == counts
            low, high = con.execute(f'SELECT min("{name}"), max("{name}") FROM {source}').fetchone()
            if kind == "VARCHAR":
                texts = [t for (t,) in con.execute(f'SELECT "{name}" FROM {source} WHERE "{name}" IS NOT NULL').fetchall()]
                lengths = [len(t) for t in texts]
                expected = (None,) * 4 + (min(lengths, default=None), max(lengths, default=None), sum(not t.strip() for t in texts))
            elif kind.startswith("TIMESTAMP"):
                expected = (None, None, low, high, None, None, None)
            elif kind == "BOOLEAN":
                expected = (None,) * 7
            else:
                expected = (low if low is None else float(low), high if high is None else float(high), *(None,) * 5)
            assert tuple(row)[5:] == expected, (table, name)
    assert columns == len(found)


def test_profile_of_odd_values_and_an_empty_table(spark):
    values = spark.createDataFrame([("　\n", 0.0), ("", -0.0), ("é ", float("nan")), (None, None)], "text string, number double")
    text, number = column_profile({"t": values}).orderBy(F.desc("column_name")).collect()
    assert (text.n_distinct, text.min_length, text.max_length, text.n_blank) == (3, 0, 2, 2)
    assert (number.n_distinct, number.min_number, number.n_missing) == (2, 0.0, 1) and number.max_number != number.max_number
    empty = column_profile({"t": values.limit(0)}).orderBy(F.desc("column_name")).collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, 0, *(None,) * 6, 0), (0, 0, 0, *(None,) * 7)]


def test_backlog_of_hand_made_orders(spark):
    orders = stage_all(raw_tables(spark, order_headers=[
        order("waits, then travels", purchased="2018-01-01 23:59:59", carrier="2018-01-03 00:00:00", delivered="2018-01-05 08:00:00", estimate="2018-01-04 00:00:00"),
        order("same day", purchased="2018-01-02 08:00:00", carrier="2018-01-02 09:00:00", delivered="2018-01-02 20:00:00"),
        order("canceled", purchased="2018-01-02 08:00:00", delivered=None, status="Canceled"),
        order("never delivered", purchased="2018-01-06 08:00:00", carrier=None, delivered=None, estimate=None, status=None),
    ]))["stg_orders"]
    rows = [tuple(r)[1:] for r in operations.order_backlog_by_day(orders).orderBy("day").collect()]
    assert rows == [(1, 0, 0), (1, 0, 0), (0, 1, 0), (0, 1, 1), (0, 0, 0), (1, 0, 0)]
    assert operations.order_backlog_by_day(orders.limit(0)).count() == 0


def test_spellings_of_a_city_are_one_city(spark):
    raw = raw_tables(
        spark,
        order_headers=[order("o1", "c1"), order("o2", "c2")],
        order_items=[item("o1", 1, "10.00"), item("o2", 1, "5.00", seller="unknown"), item("lost", 1, "1.00")],
        buyers=[buyer("c1", "a") | {"customer_city": " SÃO  Paulo"}, buyer("c2", "b") | {"customer_city": "São\tpaulo"}],
        sellers=[{"seller_id": "s1", "seller_state": "SP", "seller_city": "sao paulo"}, {"seller_id": "s2", "seller_state": "RJ", "seller_city": "Niterói"}],
    )
    s = stage_all(raw)
    found = operations.city_supply_and_demand(s["stg_order_items"], s["stg_orders"], s["stg_customers"], s["stg_sellers"])
    rows = sorted(tuple(r) for r in found.select("state", "city", "n_sellers", "bought", "sold", "bought_locally").collect())
    assert rows == [("RJ", "niteroi", 1, *[Decimal("0.00")] * 3), ("SP", "sao paulo", 1, Decimal("15.00"), Decimal("11.00"), Decimal("10.00"))]


def test_everyone_gets_a_plausible_score(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = learning.repeat_purchase_scores(spark, folder).collect()
    fact = jobs.current_order_fact(spark, folder).where("customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL")
    assert len(rows) == len({r.customer_unique_id for r in rows}) == fact.select("customer_unique_id").distinct().count()
    share = jobs.customer_features(spark, folder).where("customer_unique_id IS NOT NULL").agg(F.avg("will_return_in_6m")).first()[0]
    assert share / 2 <= statistics.fmean(r.probability for r in rows) <= 2 * share
    assert sorted(learning.repeat_purchase_scores(spark, folder).collect()) == sorted(rows)
