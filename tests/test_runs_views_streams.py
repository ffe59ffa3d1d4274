"""Recorded validation runs, SQL views of staged tables, and revenue kept up to date by a stream."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

from builders import item, order, raw_tables, review
from marketlake import jobs
from marketlake.plans.staging import stage_all
from marketlake.plans.validation import record_validation
from marketlake.plans.warehouse import Warehouse
from marketlake.streaming.revenue import maintain_monthly_revenue


def test_a_run_keeps_its_time_in_any_zone(spark, scratch_dir, monkeypatch):
    results = spark.createDataFrame([("keys", 0)], "check_name string, failures long")
    run_at = dt.datetime(2024, 1, 2, 23, 30)
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        assert record_validation(spark, results, scratch_dir, "run", run_at).first().run_at == run_at
    finally:
        monkeypatch.undo()
        time.tzset()


def test_checkpoints_of_raw_orders_add_up(spark, data_root):
    folder = f"{data_root}/sf0.001"
    jobs.raw_orders_checkpoint(spark, folder, suffix="first")
    rows = jobs.raw_orders_checkpoint(spark, folder, suffix="second").collect()
    assert {r.run_name.rsplit("-", 1)[1] for r in rows} == {"first", "second"}
    assert all((r.table_name, r.evaluated_checks, r.failed_checks, r.success) == ("order_headers", 0, 0, True) for r in rows)


def test_staged_tables_can_be_queried_in_sql(spark, scratch_dir):
    raw = raw_tables(spark, order_headers=[order("o1"), order("o2")], order_items=[item("o1", 1), item("o1", 2)])
    Warehouse(spark, scratch_dir, namespace=None).stage(raw)
    found = spark.sql("SELECT o.order_id, count(i.order_item_id) AS n FROM stg_orders o LEFT JOIN stg_order_items i USING (order_id) GROUP BY 1")
    assert sorted(map(tuple, found.collect())) == [("o1", 2), ("o2", 0)]


def test_streamed_revenue_survives_a_restart_and_late_items(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    headers = [order("o1"), order("o2", purchased="2018-02-01 00:00:00")]
    staged = stage_all(raw_tables(spark, order_headers=headers, order_reviews=[review("r1", "o1", 5), review("r2", "o1", 1)]))

    def arrive(name: str, *items: dict) -> None:
        out = os.path.join(scratch_dir, name)
        raw_tables(spark, order_items=list(items))["order_items"].coalesce(1).write.parquet(out)
        part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        os.link(os.path.join(out, part), os.path.join(landing, f"order_items-{name}.parquet"))

    def revenue() -> list[tuple]:
        paths = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "progress")
        stored = maintain_monthly_revenue(spark, landing, staged["stg_orders"], staged["stg_order_reviews"], *paths)
        return [tuple(r) for r in stored.collect()]

    january, february = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
    arrive("one", item("o1", 1, "10.00"), item("o2", 1, "3.00"))
    assert revenue() == [(january, Decimal("20.00")), (february, Decimal("3.00"))]
    assert revenue() == [(january, Decimal("20.00")), (february, Decimal("3.00"))]
    arrive("two", item("o1", 2, "1.00"), item("lost", 1, "7.00"))
    assert revenue() == [(january, Decimal("22.00")), (february, Decimal("3.00")), (None, Decimal("7.00"))]


def test_streamed_revenue_reads_tables_stored_as_folders(spark, scratch_dir):
    raw = raw_tables(spark, order_headers=[order("o1")], order_items=[item("o1", 1, "10.00"), item("o1", 2, "1.00")])
    raw["order_items"].repartition(2).write.parquet(f"{scratch_dir}/landing/order_items.parquet")
    staged, paths = stage_all(raw), (f"{scratch_dir}/table", f"{scratch_dir}/progress")
    stored = maintain_monthly_revenue(spark, f"{scratch_dir}/landing", staged["stg_orders"], staged["stg_order_reviews"], *paths)
    assert [tuple(r) for r in stored.collect()] == [(dt.date(2018, 1, 1), Decimal("11.00"))]
