"""Approximate aggregates for very large facts: distinct counts, quantiles
and frequent items, each computed in one pass with mergeable partial state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketches with 2^14 buckets: relative standard error under 1%. Small
# groups stay in the sketch's exact list mode, so counts in the tens and
# hundreds come out exact.
DEFAULT_HLL_LG_K = 14


def approx_distinct_by(
    df: DataFrame, by: str | Sequence[str], column: str, lg_config_k: int = DEFAULT_HLL_LG_K
) -> DataFrame:
    """Estimated distinct non-NULL ``column`` values per group.

    Each task builds one HLL sketch per group and only sketches are
    shuffled, so a group holding a third of all rows costs no more than any
    other. Result column: ``approx_distinct`` (bigint).
    """
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_config_k)).alias("approx_distinct")
    )


def approx_quantiles_by(
    df: DataFrame,
    by: str | Sequence[str],
    column: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of ``column`` per group, plus the exact row count.

    With the default accuracy each reported value's rank is within 1/10,000
    of the group size of the exact quantile's rank. Quantiles are values of
    the column (no interpolation). Rows with a NULL value are ignored.
    """
    keys = [by] if isinstance(by, str) else list(by)
    agg = df.where(F.col(column).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(column), list(probabilities), accuracy).alias("_q"),
    )
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def frequent_items(
    df: DataFrame, column: str, k: int = 20, min_share: float = 0.0075, max_items_tracked: int = 10_000
) -> DataFrame:
    """Most frequent non-NULL values of ``column``, found in one pass.

    Each task keeps a frequent-items sketch of bounded size, and only sketches
    are shuffled, whatever the number of distinct values. With the default
    size an estimate is within 0.1% of all rows. Values whose estimate reaches
    ``min_share`` of all non-NULL rows are returned, at most ``k``, by
    estimate descending then value.

    Columns: ``item`` and ``approx_count``.
    """
    candidates = max(k, int(2 / min_share))  # more values than can reach the share
    values = df.select(F.col(column).cast("string").alias("item")).where(F.col("item").isNotNull())
    sketch = values.agg(
        F.expr(f"approx_top_k(item, {candidates}, {max_items_tracked})").alias("top"), F.count("*").alias("n")
    )
    found = sketch.select(F.explode("top").alias("t"), "n").where(F.col("t.count") >= F.col("n") * min_share)
    ranked = found.select("t.item", F.col("t.count").alias("approx_count"))
    return ranked.orderBy(F.desc("approx_count"), F.asc("item")).limit(k)
