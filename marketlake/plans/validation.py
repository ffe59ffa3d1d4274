"""Validation suites: declared tests on the order fact, key checks on raw
tables, expectation checkpoints and a queryable history of runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.quality import (
    check_not_null,
    check_relationship,
    check_unique,
    key_check_counts,
    null_counts,
    relationship_failures,
    split_unreadable,
    summarize_checks,
)
from marketlake.sources.storage import read_table, write_table

FACT_KEY = ("order_id", "order_item_id")
FACT_NOT_NULL = ("order_item_id", "order_id", "product_id")


def fact_null_keys(fact: DataFrame, columns: Sequence[str] = FACT_NOT_NULL) -> DataFrame:
    """One row per fact row and required key column that is NULL there."""
    parts = [
        check_not_null(fact, c).select(
            F.lit(c).alias("column_name"), "order_id", "order_item_id", "product_id"
        )
        for c in columns
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def fact_duplicate_keys(fact: DataFrame) -> DataFrame:
    """(order_id, order_item_id) combinations on more than one fact row.

    Review fan-out puts every item of a twice-reviewed order here.
    """
    return check_unique(fact, FACT_KEY)


def fact_orphan_keys(fact: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orphan order and product ids of the fact, with their fact row counts.

    Rows are counted per id before the join, so the most sold product is one row there.
    """
    parts = []
    for relationship, parent in (("order_id", orders), ("product_id", products)):
        ids = fact.groupBy(relationship).agg(F.count(F.lit(1)).alias("n_rows"))
        orphans = check_relationship(ids, relationship, parent, relationship)
        parts.append(orphans.select(F.lit(relationship).alias("relationship"), F.col(relationship).alias("key_value"), "n_rows"))
    return parts[0].unionByName(parts[1])


def fact_data_tests(fact: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The six declared tests of the order fact, each with failures and status.

    Uniqueness of (order_id, order_item_id), three not-NULL keys, and order
    and product ids that must exist in the raw order and product tables.
    """
    checks = [
        ("relationships_order_id", check_relationship(fact, "order_id", orders, "order_id")),
        ("relationships_product_id", check_relationship(fact, "product_id", products, "product_id")),
    ]
    counted = [
        summarize_checks([("unique_order_id_order_item_id", check_unique(fact, FACT_KEY))]),
        null_counts(fact, FACT_NOT_NULL, [f"not_null_{c}" for c in FACT_NOT_NULL]),
    ]
    return summarize_checks(checks, "test_name", counted=counted).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )


def raw_key_checks(raw: dict[str, DataFrame], involving: str | None = None) -> DataFrame:
    """Uniqueness, not-NULL and relationship checks over the raw tables.

    ``raw`` maps raw table names to DataFrames. Check names read
    ``kind:table.column``; ``success`` is true when nothing fails. With
    ``involving``, only the checks that read that table run: its own key
    checks and every relationship where it is the child or the parent.
    """

    def wanted(*tables: str) -> bool:
        return involving is None or involving in tables

    checks: list[tuple[str, DataFrame]] = []
    counted = [
        key_check_counts(raw[table], column, f"unique:{table}.{column}", f"not_null:{table}.{column}")
        for table, column in (
            ("order_headers", "order_id"),
            ("buyers", "customer_id"),
            ("products", "product_id"),
            ("sellers", "seller_id"),
            ("marketing_qualified_leads", "mql_id"),
        )
        if table in raw and wanted(table)
    ]
    if "order_items" in raw and wanted("order_items"):
        checks.append(
            ("unique:order_items.order_id,order_item_id", check_unique(raw["order_items"], FACT_KEY))
        )
    by_parent: dict[tuple[str, str], list[tuple[str, DataFrame, str]]] = {}
    for child, column, parent, field in RELATIONSHIPS:
        if child in raw and parent in raw and wanted(child, parent):
            by_parent.setdefault((parent, field), []).append(
                (f"relationship:{child}.{column}", raw[child], column)
            )
    counted += [relationship_failures(children, raw[parent], field) for (parent, field), children in by_parent.items()]
    return summarize_checks(checks, counted=counted).withColumn("success", F.col("failures") == 0)


# (child table, column, parent table, parent column) pairs checked on raw tables.
RELATIONSHIPS = (
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_headers", "customer_id", "buyers", "customer_id"),
    ("closed_deals", "mql_id", "marketing_qualified_leads", "mql_id"),
    ("closed_deals", "seller_id", "sellers", "seller_id"),
)


def run_name_for(run_at: dt.datetime, suffix: str) -> str:
    """Run name from its time: ``yyyyMMdd-HHmmss-<suffix>``."""
    return f"{run_at.strftime('%Y%m%d-%H%M%S')}-{suffix}"


def record_validation(
    spark: SparkSession,
    results: DataFrame,
    history_path: str,
    run_name: str,
    run_at: dt.datetime,
) -> DataFrame:
    """Append one run's per-check rows to the history and return the whole history.

    The history is partitioned by run name and written with dynamic
    partition overwrite: earlier runs are never touched, and recording the
    same run name again replaces only that run's rows.
    """
    tagged = results.select(
        F.lit(run_name).alias("run_name"),
        F.lit(run_at.isoformat(" ")).cast("timestamp_ntz").alias("run_at"),  # as text, so that no time zone shifts it
        *[F.col(c) for c in results.columns],
    )
    write_table(tagged, history_path, partition_by=["run_name"])
    history = read_table(spark, history_path)
    return history.select("run_name", *[c for c in history.columns if c != "run_name"])


def validate(df: DataFrame, expectations: Sequence[tuple[str, Column]]) -> DataFrame:
    """Evaluate row-level expectations over a whole table: one row per expectation.

    Each expectation is ``(name, predicate)``; ``failures`` counts rows where
    the predicate is false or NULL and ``success`` is true when there are
    none. All expectations are counted in one pass over the table.
    """
    if not expectations:
        return df.sparkSession.createDataFrame([], "check_name string, failures bigint, success boolean")
    counts = df.agg(
        *[F.count(F.when(~F.coalesce(pred, F.lit(False)), 1)).alias(f"_v{i}") for i, (_, pred) in enumerate(expectations)]
    )
    rows = F.array(
        *[F.struct(F.lit(name).alias("check_name"), F.col(f"_v{i}").alias("failures"))
          for i, (name, _) in enumerate(expectations)]
    )
    return counts.select(F.explode(rows).alias("c")).select(
        "c.check_name", "c.failures", (F.col("c.failures") == 0).alias("success")
    )


def validate_expectations(
    df: DataFrame,
    table_name: str,
    run_name: str,
    expectations: Sequence[tuple[str, Column]] = (),
) -> DataFrame:
    """Evaluate an expectation suite over a whole table: one result row for the run.

    ``evaluated_checks`` is the number of expectations, ``failed_checks``
    those with at least one violating row (see :func:`validate`). An empty
    suite evaluates nothing and succeeds. ``rows_evaluated`` records how
    many rows the run saw.
    """
    per_check = validate(df, expectations)
    summary = per_check.agg(
        F.count(F.lit(1)).alias("evaluated"), F.count(F.when(~F.col("success"), 1)).alias("failed")
    )
    rows = df.agg(F.count(F.lit(1))).scalar()
    return summary.select(
        F.lit(run_name).alias("run_name"),
        F.lit(table_name).alias("table_name"),
        F.col("evaluated").cast("int").alias("evaluated_checks"),
        F.col("failed").cast("int").alias("failed_checks"),
        (F.col("failed") == 0).alias("success"),
        rows.alias("rows_evaluated"),
    )


def checkpoint_history(spark: SparkSession, result: DataFrame, history_path: str) -> DataFrame:
    """Append a checkpoint result to its history (replacing a rerun of the same
    run name) and return every recorded run (without the row counts, which
    stay in the stored history)."""
    write_table(result, history_path, partition_by=["run_name"])
    history = read_table(spark, history_path)
    return history.select("run_name", "table_name", "evaluated_checks", "failed_checks", "success")


def quarantine_unreadable_approvals(
    orders: DataFrame, quarantine_path: str, drop: bool = True
) -> DataFrame:
    """Write raw orders with unreadable approval text to a side table.

    Returns the orders to stage: all readable rows unchanged and, unless
    ``drop``, the quarantined rows with a NULL approval text.
    """
    readable, quarantined = split_unreadable(orders, "order_approved_at")
    write_table(quarantined.select("order_id", "order_approved_at"), quarantine_path)
    if drop:
        return readable
    return readable.unionByName(quarantined.withColumn("order_approved_at", F.lit(None).cast("string")))
