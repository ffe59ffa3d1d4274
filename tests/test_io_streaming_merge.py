"""Loads, stored histories, streams with restarts, and incremental fact merges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import fact_of, item, order, raw_tables, review
from marketlake.plans import validation
from marketlake.plans.merge import compact_order_fact, merge_changed_orders, merge_order_fact, read_order_fact, write_order_fact
from marketlake.plans.staging import stage_all
from marketlake.sources import  read_table
from marketlake.streaming.ingest import ingest_order_stream

from helpers import same_bag


def test_validation_history_appends_and_replaces_a_rerun(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    results = spark.createDataFrame([("c1", 0, True), ("c2", 3, False)], "check_name string, failures long, success boolean")
    at = dt.datetime(2024, 5, 1, 10, 0, 0)
    validation.record_validation(spark, results, path, validation.run_name_for(at, "raw"), at)
    later = dt.datetime(2024, 5, 2, 10, 0, 0)
    validation.record_validation(spark, results, path, validation.run_name_for(later, "raw"), later)
    history = validation.record_validation(spark, results.where("check_name = 'c1'"), path,
                                           validation.run_name_for(later, "raw"), later)
    counts = {r.run_name: r["count"] for r in history.groupBy("run_name").count().collect()}
    assert counts == {"20240501-100000-raw": 2, "20240502-100000-raw": 1}


def test_quarantine_keeps_valid_rows_unchanged(spark, scratch_dir):
    raw = raw_tables(spark, order_headers=[order("ok"), order("blank", approved="  "), order("null", approved=None),
                                           order("bad", approved="21/10/2017 06:57")])
    kept = validation.quarantine_unreadable_approvals(raw["order_headers"], os.path.join(scratch_dir, "q"))
    assert sorted(r.order_id for r in kept.collect()) == ["blank", "null", "ok"]
    side = read_table(spark, os.path.join(scratch_dir, "q")).collect()
    assert [(r.order_id, r.order_approved_at) for r in side] == [("bad", "21/10/2017 06:57")]


def test_order_stream_resumes_without_loss_or_repeats(spark, data_root, scratch_dir):
    orders = spark.read.parquet(f"{data_root}/sf0.01/order_headers.parquet")
    landing = os.path.join(scratch_dir, "landing")
    parts = orders.randomSplit([1.0, 1.0, 1.0], seed=7)
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    # Files arrive in two waves; the stream is stopped in between.
    parts[0].coalesce(1).write.parquet(os.path.join(scratch_dir, "w1"))
    parts[1].unionByName(parts[2]).coalesce(2).write.parquet(os.path.join(scratch_dir, "w2"))
    os.makedirs(landing)
    for wave in ("w1", "w2"):
        folder = os.path.join(scratch_dir, wave)
        for i, name in enumerate(sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))):
            os.link(os.path.join(folder, name), os.path.join(landing, f"order_headers-{wave}-{i}.parquet"))
        stored = ingest_order_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    stored = ingest_order_stream(spark, landing, table, checkpoint)
    assert stored.count() == orders.count()
    assert stored.exceptAll(orders).count() == 0 and orders.exceptAll(stored).count() == 0


def test_order_stream_reads_files_added_to_a_table_folder(spark, scratch_dir):
    paths = [os.path.join(scratch_dir, name) for name in ("landing", "table", "progress")]
    for orders in (["o1", "o2"], ["o2", "o3"]):
        rows = raw_tables(spark, order_headers=[order(o) for o in orders])["order_headers"]
        rows.repartition(2).write.mode("append").parquet(os.path.join(paths[0], "order_headers.parquet"))
        stored = ingest_order_stream(spark, *paths)
    assert sorted(r.order_id for r in stored.collect()) == ["o1", "o2", "o2", "o3"]


def test_order_stream_without_files_gives_an_empty_table_until_some_arrive(spark, scratch_dir):
    paths = [os.path.join(scratch_dir, name) for name in ("landing", "table", "progress")]
    os.makedirs(paths[0])
    rows = raw_tables(spark, order_headers=[order("o1")])["order_headers"]
    stored = ingest_order_stream(spark, *paths)
    assert stored.count() == 0 and stored.dtypes == rows.dtypes
    rows.write.parquet(os.path.join(paths[0], "order_headers.parquet"))
    assert [r.order_id for r in ingest_order_stream(spark, *paths).collect()] == ["o1"]


def merge_case(spark):
    """Orders o1..o3; the new state drops o2's review and all of o3's items."""
    old = raw_tables(
        spark,
        order_headers=[order(o) for o in ("o1", "o2", "o3")],
        order_items=[item("o1", 1), item("o2", 1), item("o2", 2), item("o3", 1)],
        order_reviews=[review("r1", "o1", 5), review("r2", "o2", 2)],
    )
    new = dict(old)
    new["order_reviews"] = raw_tables(spark, order_reviews=[review("r1", "o1", 5)])["order_reviews"]
    new["order_items"] = raw_tables(spark, order_items=[item("o1", 1), item("o2", 1), item("o2", 2)])["order_items"]
    return old, new


def rows_of(df):
    return [tuple(r) for r in df.select(sorted(df.columns)).collect()]


def test_merge_equals_rebuild_and_is_idempotent(spark, scratch_dir):
    old, new = merge_case(spark)
    changed = spark.createDataFrame([("o2",), ("o3",), (None,)], "order_id string")
    path = os.path.join(scratch_dir, "fact")
    write_order_fact(fact_of(old), path)
    assert same_bag(rows_of(read_order_fact(spark, path)), rows_of(fact_of(old)))
    base = set(read_order_fact(spark, path).inputFiles())
    for _ in range(2):
        stored = merge_changed_orders(spark, path, changed, stage_all(new))
        assert same_bag(rows_of(stored), rows_of(fact_of(new)))
        assert base <= set(stored.inputFiles())
    # A later change of an order counts, whatever earlier ones said.
    stored = merge_changed_orders(spark, path, changed, stage_all(old))
    assert same_bag(rows_of(stored), rows_of(fact_of(old)))
    compact_order_fact(spark, path)
    compacted = read_order_fact(spark, path)
    assert same_bag(rows_of(compacted), rows_of(fact_of(old))) and not base & set(compacted.inputFiles())


def test_a_repeated_merge_leaves_one_version_of_its_rows(spark, scratch_dir):
    old, new = merge_case(spark)
    path = os.path.join(scratch_dir, "fact")
    write_order_fact(fact_of(old), path)
    changed = spark.createDataFrame([("o2",), ("o3",)], "order_id string")
    for _ in range(2):
        stored = merge_changed_orders(spark, path, changed, stage_all(new), number=1)
        assert same_bag(rows_of(stored), rows_of(fact_of(new)))
        changes = {part for f in stored.inputFiles() for part in f.split("/") if part.startswith("change_number=")}
        assert changes == {"change_number=1"}


def test_a_merge_stopped_before_its_ids_has_no_effect(spark, scratch_dir):
    old, new = merge_case(spark)
    path = os.path.join(scratch_dir, "fact")
    write_order_fact(fact_of(old), path)
    changed = spark.createDataFrame([("o2",)], "order_id string")
    stopped = changed.select(F.when(F.col("order_id") != "o2", "x").otherwise(F.raise_error(F.lit("stopped"))).alias("order_id"))
    with pytest.raises(Exception, match="stopped"):
        merge_order_fact(spark, path, stopped, fact_of(new).where("order_id = 'o2'"))
    assert same_bag(rows_of(read_order_fact(spark, path)), rows_of(fact_of(old)))


def test_frequent_items_against_exact_counts(spark):
    from marketlake.operators.sketches import frequent_items

    # A skewed column: one value holds a third of the rows, a few are common, most are rare.
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(5) for _ in range(300)] + [(f"cold{i}",) for i in range(4500)]
    df = spark.createDataFrame(rows + [(None,)] * 50, "v string").repartition(7)
    got = {r.item: r.approx_count for r in frequent_items(df, "v", k=20).collect()}
    total = len(rows)
    exact = {"hot": 3000, **{f"warm{i}": 300 for i in range(5)}}
    assert set(got) == set(exact)
    for key, count in got.items():
        assert count <= exact[key] and exact[key] - count <= 0.001 * total


def test_approximate_distinct_is_exact_for_small_groups(spark):
    from marketlake.operators.sketches import approx_distinct_by

    df = spark.range(0, 20000).select(
        (F.col("id") % 40).alias("g"), F.sha1(F.col("id").cast("string")).alias("p")
    ).unionByName(spark.createDataFrame([(1, None)], "g long, p string"))
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.count_distinct("p").alias("n")).collect()}
    approx = {r.g: r.approx_distinct for r in approx_distinct_by(df, "g", "p").collect()}
    assert approx == exact
    big = spark.range(0, 200000).select(F.lit(1).alias("g"), F.sha1(F.col("id").cast("string")).alias("p"))
    estimate = approx_distinct_by(big, "g", "p").collect()[0].approx_distinct
    assert abs(estimate - 200000) <= 0.06 * 200000


def test_streamed_fact_over_two_waves_equals_batch_fact(spark, data_root, scratch_dir):
    from marketlake import jobs
    from marketlake.plans.staging import stg_customers, stg_products, stg_sellers
    from marketlake.sources.raw import read_raw
    from marketlake.streaming.order_fact import ORDER_TABLES, maintain_order_fact

    folder = f"{data_root}/sf0.001"
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    # Each order table arrives in two waves split by order id, so some orders
    # get their items in the first wave and their reviews in the second.
    for table in ORDER_TABLES:
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        first = df.where(F.substring("order_id", 1, 1) < "8")
        second = df.where(~(F.substring("order_id", 1, 1) < "8"))
        if table in ("order_reviews", "order_payments"):
            first, second = second, first
        for wave, part in (("1", first), ("2", second)):
            out = os.path.join(scratch_dir, f"{table}-{wave}")
            part.coalesce(1).write.parquet(out)
    root = os.path.join(scratch_dir, "stream")
    dims = (
        stg_products(read_raw(spark, folder, "products")),
        stg_customers(read_raw(spark, folder, "buyers")),
        stg_sellers(read_raw(spark, folder, "sellers")),
    )
    for wave in ("1", "2"):
        for table in ORDER_TABLES:
            out = os.path.join(scratch_dir, f"{table}-{wave}")
            for i, name in enumerate(sorted(f for f in os.listdir(out) if f.endswith(".parquet"))):
                os.link(os.path.join(out, name), os.path.join(landing, f"{table}-w{wave}-{i}.parquet"))
        stored = maintain_order_fact(spark, landing, root, *dims)
    expected = jobs.build_order_fact(spark, folder)
    got = stored.select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_expectations_count_violations_per_check(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (-1, "c")], "n int, s string")
    checks = [("positive", F.col("n") > 0), ("has_text", F.col("s").isNotNull()), ("small", F.col("n") < 10)]
    got = {r.check_name: (r.failures, r.success) for r in validation.validate(df, checks).collect()}
    assert got == {"positive": (1, False), "has_text": (1, False), "small": (0, True)}
    run = validation.validate_expectations(df, "t", "run-1", checks).collect()[0]
    assert (run.evaluated_checks, run.failed_checks, run.success) == (3, 2, False)
    empty = validation.validate_expectations(df, "t", "run-2").collect()[0]
    assert (empty.evaluated_checks, empty.failed_checks, empty.success) == (0, 0, True)


def test_delivery_quantiles_have_ranks_within_one_percent(spark, data_root):
    from marketlake import jobs

    folder = f"{data_root}/sf0.01"
    got = {r.state: r for r in jobs.delivery_days_quantiles(spark, folder).collect()}
    orders = spark.read.parquet(f"{folder}/order_headers.parquet").where("order_delivered_customer_date IS NOT NULL")
    buyers = spark.read.parquet(f"{folder}/buyers.parquet")
    rows = orders.join(buyers, "customer_id", "left").select(
        "customer_state",
        F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp")).alias("d"),
    ).collect()
    by_state: dict = {}
    for r in rows:
        by_state.setdefault(r.customer_state, []).append(r.d)
    assert set(got) == set(by_state)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state].n_orders == n
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            v = getattr(got[state], name)
            # Ranks (1-based) occupied by the reported value must reach within 1% of n of the exact rank.
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = max(1, int(-(-q * n // 1)))
            assert lo <= hi
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_streamed_fact_when_batches_hold_only_some_tables(spark, data_root, scratch_dir):
    from marketlake import jobs
    from marketlake.plans.staging import stg_customers, stg_products, stg_sellers
    from marketlake.sources.raw import read_raw
    from marketlake.streaming.order_fact import maintain_order_fact

    folder = f"{data_root}/sf0.001"
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    root = os.path.join(scratch_dir, "stream")
    dims = (
        stg_products(read_raw(spark, folder, "products")),
        stg_customers(read_raw(spark, folder, "buyers")),
        stg_sellers(read_raw(spark, folder, "sellers")),
    )
    # First only orders and items arrive, later only payments and reviews.
    for wave, tables in (("1", ("order_headers", "order_items")), ("2", ("order_payments", "order_reviews"))):
        for table in tables:
            out = os.path.join(scratch_dir, f"{table}-{wave}")
            spark.read.parquet(f"{folder}/{table}.parquet").coalesce(1).write.parquet(out)
            for i, name in enumerate(sorted(f for f in os.listdir(out) if f.endswith(".parquet"))):
                os.link(os.path.join(out, name), os.path.join(landing, f"{table}-w{wave}-{i}.parquet"))
        stored = maintain_order_fact(spark, landing, root, *dims)
    expected = jobs.build_order_fact(spark, folder)
    got = stored.select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
