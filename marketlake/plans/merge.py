"""Incremental maintenance of the stored order fact.

When the raw rows of some orders change, only those orders' fact rows are
recomputed. They are stored beside the base table, with the ids of the orders
they replace:

    {path}/base                      the fact as last written whole
    {path}/changes/VERSION/rows      recomputed rows, by change number
    {path}/changes/VERSION/orders    ids of the changed orders, by change number

A reader leaves out the base rows of changed orders and takes each one's rows
of its latest change instead. So a merge costs in proportion to the change and
leaves every other file alone. An order that lost all its items is simply an id
without rows. A change counts once its ids are stored, after its rows, so a
stopped merge has no effect and can be repeated.

:func:`compact_order_fact` writes base and changes together as a new base.
Run it when the changes have grown to a fair share of the table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.plans.marts import order_fact
from marketlake.sources.storage import list_files, path_exists, read_table, table_location, write_table

CHANGE = "change_number"


def write_order_fact(fact: DataFrame, path: str) -> None:
    """Replace the whole stored fact."""
    write_table(fact, f"{path}/base")


def _changes(spark: SparkSession, path: str) -> str:
    """Where changes to the current base are kept; a new base starts without any."""
    return f"{path}/changes/{posixpath.basename(table_location(spark, f'{path}/base'))}"


def read_order_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with all merged changes."""
    base, changes = read_table(spark, f"{path}/base"), _changes(spark, path)
    if not path_exists(spark, f"{changes}/orders"):
        return base
    orders = spark.read.schema(f"order_id string, {CHANGE} int").parquet(f"{changes}/orders")
    latest = orders.groupBy("order_id").agg(F.max(CHANGE).alias(CHANGE))
    rows = spark.read.schema(T.StructType([*base.schema, T.StructField(CHANGE, T.IntegerType())])).parquet(f"{changes}/rows")
    current = rows.join(latest, ["order_id", CHANGE], "left_semi").select(base.columns)
    return base.join(latest, "order_id", "left_anti").select(base.columns).union(current)


def compact_order_fact(spark: SparkSession, path: str) -> None:
    """Write the fact with its changes as a new base."""
    write_order_fact(read_order_fact(spark, path), path)


def order_fact_for_orders(
    order_ids: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Fact rows of the given orders only, from staged raw tables.

    The order-keyed tables are cut to the changed ids first (a broadcast
    semi join when the id set is small), so the work scales with the
    change, not with the whole history.
    """
    ids = order_ids.select("order_id").distinct()

    def only(df: DataFrame) -> DataFrame:
        return df.join(ids, on="order_id", how="left_semi")

    return order_fact(only(items), only(orders), products, customers, only(payments), only(reviews), sellers)


def merge_order_fact(
    spark: SparkSession, path: str, changed_order_ids: DataFrame, recomputed: DataFrame, number: int | None = None
) -> None:
    """Replace the stored rows of the changed orders with ``recomputed`` rows.

    ``recomputed`` holds the complete new fact rows of exactly the changed
    orders (possibly none for an order that lost all its items). Later numbers
    win; by default a merge takes the next one. Merging again under the same
    number replaces the first attempt.
    """
    if not path_exists(spark, f"{path}/base"):
        write_order_fact(recomputed, path)
        return
    changes = _changes(spark, path)
    if number is None:
        known = list_files(spark, f"{changes}/orders") if path_exists(spark, f"{changes}/orders") else []
        number = max((int(p.rsplit("=", 1)[1]) for p in known if f"{CHANGE}=" in p), default=0) + 1
    ids = changed_order_ids.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    for name, df in (("rows", recomputed), ("orders", ids)):
        write_table(df.withColumn(CHANGE, F.lit(number)), f"{changes}/{name}", partition_by=[CHANGE])


def merge_changed_orders(
    spark: SparkSession, path: str, changed_order_ids: DataFrame, staged: dict[str, DataFrame], number: int | None = None
) -> DataFrame:
    """Recompute the changed orders from the staged tables, merge them, and return the fact.

    Give a merge that may be repeated its ``number``, so that a repetition replaces
    the first attempt (see :func:`merge_order_fact`) and readers pass over no outdated rows.
    """
    names = ("order_items", "orders", "products", "customers", "order_payments", "order_reviews", "sellers")
    recomputed = order_fact_for_orders(changed_order_ids, *[staged[f"stg_{name}"] for name in names])
    merge_order_fact(spark, path, changed_order_ids, recomputed, number)
    return read_order_fact(spark, path)
