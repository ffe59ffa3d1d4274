"""Versions of catalogue rows over time, merged load by load.

Each version is valid from the day of the load that brought it until the day
of the load that changed or dropped it. Reports join on the day to see the
attributes of that time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.storage import path_exists, read_table, write_table

VALID = ["valid_from", "valid_to"]


def merge_versions(history: DataFrame, load: DataFrame, key: str, day: dt.date) -> DataFrame:
    """``history`` after a full load of the catalogue on ``day``.

    A row that is new, or differs from its current version in any column (NULL
    equals NULL), gets a version from ``day`` on; the version it replaces ends
    then, and so does that of a row missing from the load. If a load is
    corrected on its own day, the corrected version takes the place of the
    first. Rows without a key cannot be followed and are left out; of several
    rows with one key the greatest by value counts.
    """
    columns = [c for c in load.columns if c != key]
    loaded = load.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*columns)).alias("new"))
    current = history.where("valid_to is null").select(key, F.struct(*columns).alias("old"), "valid_from")
    both = current.join(loaded, key, "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    today = F.lit(day)
    none = F.lit(None).cast("date")
    kept = F.when(F.col("old").isNotNull() & (same | (F.col("valid_from") < today)), F.struct(
        F.col("old").alias("row"), F.col("valid_from"), F.when(~same, today).otherwise(none).alias("valid_to")
    ))
    added = F.when(F.col("new").isNotNull() & ~same, F.struct(F.col("new").alias("row"), today.alias("valid_from"), none.alias("valid_to")))
    versions = both.select(key, F.inline(F.array_compact(F.array(kept, added)))).select(key, "row.*", *VALID)
    ended = history.where("valid_to is not null")
    return ended.select(versions.columns).union(versions)


def merge_load(spark: SparkSession, path: str, load: DataFrame, key: str, day: dt.date) -> DataFrame:
    """Merge a load into the history stored at ``path``; return what is stored.

    Merging a load again changes nothing, also after later ones.
    """
    if path_exists(spark, path):
        history = read_table(spark, path)
        latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).scalar()
        if not spark.range(1).where(F.coalesce(latest <= F.lit(day), F.lit(True))).count():
            return history
    else:
        history = load.limit(0).withColumns({name: F.lit(None).cast("date") for name in VALID})
    write_table(merge_versions(history, load, key, day), path)
    return read_table(spark, path)
