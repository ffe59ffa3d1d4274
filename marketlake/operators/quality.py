"""Data-quality checks that return their violations as DataFrames.

A check is a DataFrame of violating rows (or violating key values): empty
means it passes. ``summarize_checks`` turns any number of checks into one
row each with the failure count, evaluated as one Spark job so every check
runs even when others fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.time import is_unreadable_timestamp


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key values occurring on more than one row, with their row count.

    NULLs group together as one value. Counting combines on the map side,
    so a hot key does not overload a task.
    """
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no exactly equal ``parent.field``."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, on=column, how="left_anti")


def relationship_failures(
    children: Sequence[tuple[str, DataFrame, str]], parent: DataFrame, field: str
) -> DataFrame:
    """Orphan counts of several child keys that share one parent key.

    ``children`` holds ``(check_name, child, column)``. All child keys are
    tagged with their check name and checked against the parent in a single
    anti join, so the parent keys are read and shuffled once however many
    tables point at them. One ``(check_name, failures)`` row per child,
    zero included; NULL child keys are never orphans. Children are counted per
    key before the join, so a key with very many rows meets it as one row.
    """
    keys = None
    for name, child, column in children:
        part = child.select(F.lit(name).alias("check_name"), F.col(column).alias("_key")).where(
            F.col("_key").isNotNull()
        )
        keys = part if keys is None else keys.unionByName(part)
    keys = keys.groupBy("check_name", "_key").agg(F.count(F.lit(1)).alias("_n"))
    parent_keys = parent.select(F.col(field).alias("_key")).where(F.col("_key").isNotNull())
    orphans = keys.join(parent_keys, on="_key", how="left_anti")
    # A zero row per check, summed with the orphans, keeps checks that pass.
    zeros = parent.sparkSession.createDataFrame([(n,) for n, _, _ in children], "check_name string")
    tagged = orphans.select("check_name", "_n").unionByName(
        zeros.select("check_name", F.lit(0).alias("_n"))
    )
    return tagged.groupBy("check_name").agg(F.sum("_n").cast("bigint").alias("failures"))


def key_check_counts(df: DataFrame, column: str, unique_name: str, not_null_name: str) -> DataFrame:
    """Uniqueness and not-NULL failures of one key column from a single grouping.

    Two rows ``(check_name, failures)``: key values (NULL as one value) on
    more than one row, and rows whose key is NULL. One scan and one shuffle
    serve both checks.
    """
    per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.agg(
        F.count(F.when(F.col("n") > 1, 1)).alias("dup"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit(unique_name).alias("check_name"), F.col("dup").alias("failures")),
                F.struct(F.lit(not_null_name).alias("check_name"), F.col("nulls").alias("failures")),
            )
        ).alias("c")
    ).select("c.check_name", "c.failures")


def null_counts(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Rows with a NULL in each column, as ``(check_name, failures)`` rows, in one scan."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = F.array(
        *[F.struct(F.lit(name).alias("check_name"), F.col(f"_n{i}").alias("failures")) for i, name in enumerate(names)]
    )
    return counts.select(F.explode(rows).alias("c")).select("c.check_name", "c.failures")


def summarize_checks(
    checks: Sequence[tuple[str, DataFrame]],
    name_column: str = "check_name",
    counted: Sequence[DataFrame] = (),
) -> DataFrame:
    """One row per named check: ``failures`` is the number of violations.

    ``counted`` adds results that are already ``(check_name, failures)``
    rows, such as those of :func:`key_check_counts`.
    """
    rows = [c.withColumnRenamed("check_name", name_column) for c in counted] + [
        violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias(name_column), "failures"
        )
        for name, violations in checks
    ]
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


# Times as JSON text down to the microsecond; the default stops at milliseconds.
_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _normalized_columns(df: DataFrame) -> list:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)  # -0.0 + 0.0 is 0.0: equal values encode equally
        cols.append(c.alias(field.name))
    return cols


def exact_duplicate_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows, distinct rows and rows that repeat another exactly.

    Rows are equal when every column is equal, NULL matching NULL and text
    compared exactly.

    Every row of every table is reduced to its table name and a 96-bit hash
    of the whole row, and one grouping over all tables counts rows per
    hash: only hashes and counts are shuffled. A row whose hash occurs once
    is certainly distinct. Only rows whose hash repeats are compared again
    by their full contents (encoded as JSON), so a hash collision can never
    merge two different rows and long texts cross the network only for
    candidate repeats.
    """
    encoded = None
    for name, df in tables.items():
        cols = _normalized_columns(df)
        part = df.select(
            F.lit(name).alias("table_name"),
            F.xxhash64(*cols).alias("_h1"),
            F.hash(*cols).alias("_h2"),
            F.to_json(F.struct(*cols), _EXACT_TIMES).alias("_row"),
        )
        encoded = part if encoded is None else encoded.unionByName(part)
    keys = ["table_name", "_h1", "_h2"]
    per_hash = encoded.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_hash.groupBy("table_name").agg(
        F.sum("_n").cast("bigint").alias("_rows"),
        F.count(F.when(F.col("_n") == 1, 1)).alias("_unique"),
    ).select("table_name", "_rows", "_unique", F.lit(0).cast("bigint").alias("_repeated"))
    candidates = encoded.join(per_hash.where(F.col("_n") > 1).select(*keys), on=keys, how="left_semi")
    verified = (
        candidates.groupBy("table_name", "_row").agg(F.count(F.lit(1)).alias("_k"))
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("_repeated"))
        .select("table_name", F.lit(0).cast("bigint").alias("_rows"), F.lit(0).cast("bigint").alias("_unique"), "_repeated")
    )
    # A zero row per table, summed with the partial counts, keeps empty tables.
    zeros = per_hash.sparkSession.createDataFrame([(n, 0, 0, 0) for n in tables], "table_name string, _rows long, _unique long, _repeated long")
    summed = totals.unionByName(verified).unionByName(zeros).groupBy("table_name").agg(
        F.sum("_rows").alias("row_count"), (F.sum("_unique") + F.sum("_repeated")).alias("distinct_rows")
    )
    return summed.select(
        "table_name",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def split_unreadable(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``(readable, quarantined)`` rows of ``df`` by the time text in ``column``.

    A row is quarantined when the text is present, not blank, and not an
    ISO date-time. NULL and blank values are readable (they stage as NULL).
    """
    bad: Column = F.coalesce(is_unreadable_timestamp(F.col(column)), F.lit(False))
    return df.where(~bad), df.where(bad)
