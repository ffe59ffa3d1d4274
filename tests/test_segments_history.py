"""Customer clusters, catalogue versions, replaced tables, and CSV folders of any kind."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import item, order, raw_tables
from marketlake import jobs
from marketlake.plans.history import merge_load
from marketlake.session import warehouse_root
from marketlake.sources import read_table, write_table
from marketlake.streaming.order_fact import maintain_order_fact
from marketlake.plans.staging import stage_all


def test_versions_follow_the_loads(spark, scratch_dir):
    path, schema = os.path.join(scratch_dir, "history"), "id string, colour string, size int"

    def merge(day: int, *rows: tuple) -> list[tuple]:
        load = spark.createDataFrame([*rows, (None, "lost", 0)], schema)
        return sorted((tuple(r) for r in merge_load(spark, path, load, "id", dt.date(2024, 1, day)).collect()), key=str)

    def days(first: int, last: int | None = None) -> tuple:
        return dt.date(2024, 1, first), last and dt.date(2024, 1, last)

    first = [("a", "red", None), ("b", "blue", 1), ("c", "grey", 2)]
    assert merge(1, *first) == [(*row, *days(1)) for row in first]
    second = [("a", "red", None), ("b", "Blue", 1), ("d", None, None), ("d", None, None)]
    expected = [("a", "red", None, *days(1)), ("b", "Blue", 1, *days(5)), ("b", "blue", 1, *days(1, 5)), ("c", "grey", 2, *days(1, 5)), ("d", None, None, *days(5))]
    assert merge(5, *second) == expected
    assert merge(5, *second) == expected and merge(1, *first) == expected
    back = merge(9, ("c", "grey", 2))
    assert ("c", "grey", 2, *days(9)) in back and ("c", "grey", 2, *days(1, 5)) in back
    corrected = merge(9, ("c", "green", 2))
    assert [r for r in corrected if r[0] == "c"] == [("c", "green", 2, *days(9)), ("c", "grey", 2, *days(1, 5))]


def test_a_stopped_write_leaves_the_old_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    write_table(spark.range(5).withColumn("old", F.lit("x")), path)
    opened = read_table(spark, path)
    broken = spark.range(100).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_table(broken, path)
    assert read_table(spark, path).columns == ["id", "old"] and read_table(spark, path).count() == 5
    write_table(spark.range(7), path)
    assert read_table(spark, path).count() == 7 and opened.count() == 5


def test_reports_reuse_the_stored_fact_until_the_raw_files_change(spark, data_root, scratch_dir):
    folder = os.path.join(scratch_dir, "raw")
    for name, df in raw_tables(spark, order_headers=[order("o1")], order_items=[item("o1", 1)]).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    plan = jobs.monthly_revenue(spark, folder)
    assert "Join" not in plan._jdf.queryExecution().optimizedPlan().toString()
    facts = f"{warehouse_root(spark, folder)}/marts/order_fact"
    files = set(read_table(spark, facts).inputFiles())
    assert jobs.average_order_value(spark, folder).count() == 1 and set(read_table(spark, facts).inputFiles()) == files
    raw_tables(spark, order_items=[item("o1", 2)])["order_items"].write.mode("append").parquet(f"{folder}/order_items.parquet")
    assert str(jobs.monthly_revenue(spark, folder).first().monthly_revenue) == "42.66"


def test_streamed_fact_keeps_microseconds(spark, scratch_dir):
    raw = raw_tables(spark, order_headers=[order("o1", purchased="2018-01-07 10:00:00.123456")], order_items=[item("o1", 1)])
    for name in ("order_headers", "order_items"):
        out = os.path.join(scratch_dir, name)
        raw[name].coalesce(1).write.parquet(out)
        os.makedirs(os.path.join(scratch_dir, "landing"), exist_ok=True)
        part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        os.link(os.path.join(out, part), os.path.join(scratch_dir, "landing", f"{name}-1.parquet"))
    staged = stage_all(raw)
    dims = staged["stg_products"], staged["stg_customers"], staged["stg_sellers"]
    fact = maintain_order_fact(spark, os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stream"), *dims)
    assert fact.first().purchased_at == dt.datetime(2018, 1, 7, 10, 0, 0, 123456)
