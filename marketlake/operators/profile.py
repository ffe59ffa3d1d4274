"""Profiles of table columns: counts, distinct values, extremes and text lengths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.NumericType):
        return "number"
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return "time"
    return "text" if isinstance(dtype, T.StringType) else "other"


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table, over all rows.

    Counts are exact. Extremes are given for numbers and times; lengths, in
    characters, and blank values for text. What does not apply to a column's
    type is NULL, as are the extremes of a column without values. NaN is a value
    greater than all numbers. An empty table still lists its columns.

    All columns are laid out as (table, column, value) rows and counted by value
    together. A value in very many rows is summed up before it is
    shuffled, and each further figure is worked out once per different value.
    Columns must be of simple types.
    """
    spark = next(iter(tables.values())).sparkSession
    columns, parts = [], []
    for table, df in tables.items():
        values = []
        for field in df.schema.fields:
            kind, value = _kind(field.dataType), df[f"`{field.name}`"]
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                value = value + F.lit(0).cast(field.dataType)  # makes -0.0 and 0.0 one value
            columns.append((table, field.name, kind))
            values.append(F.struct(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), value.cast("string").alias("value")))
        parts.append(df.select(F.inline(F.array(*values))))
    listed = F.broadcast(spark.createDataFrame(columns, "table_name string, column_name string, kind string"))
    counted = reduce(DataFrame.unionAll, parts).groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))
    value, n = F.col("value"), F.col("n")
    typed = counted.join(listed, ["table_name", "column_name"])
    number = F.when(F.col("kind") == "number", value.try_cast("double"))
    time = F.when(F.col("kind") == "time", value.try_cast("timestamp_ntz"))
    length = F.when(F.col("kind") == "text", F.char_length(value))
    blank = F.when(F.col("kind") == "text", F.when(value.rlike(r"\A\p{IsWhite_Space}*\z"), n).otherwise(0))
    figures = typed.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(value.isNull(), n).otherwise(0)).alias("n_missing"),
        F.count("value").alias("n_distinct"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.min(time).alias("min_time"),
        F.max(time).alias("max_time"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        F.sum(blank).alias("n_blank"),
    )
    found = listed.join(figures, ["table_name", "column_name"], "left")
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("n_rows", "n_missing", "n_distinct")}
    counts["n_blank"] = F.when(F.col("kind") == "text", F.coalesce("n_blank", F.lit(0)))
    return found.select("table_name", "column_name", *[counts.get(c, F.col(c)).alias(c) for c in figures.columns[2:]])
