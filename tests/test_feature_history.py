"""The monthly feature history grows month by month and agrees with a direct count."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans.feature_history import add_months_of_purchases
from marketlake.plans.marts import customer_features

from helpers import norm_rows, same_bag


def test_added_months_equal_a_history_of_everything(spark, data_root, scratch_dir):
    fact = jobs.current_order_fact(spark, f"{data_root}/sf0.001")
    grown, whole = os.path.join(scratch_dir, "grown"), os.path.join(scratch_dir, "whole")
    bound = F.lit("2018-05-01").cast("timestamp_ntz")
    first = norm_rows(add_months_of_purchases(fact.where(F.col("purchased_at") < bound), grown).collect())
    later = fact.where(F.col("purchased_at") >= bound)
    expected = norm_rows(add_months_of_purchases(fact, whole).collect())
    assert 0 < len(first) < len(expected)
    for _ in range(2):  # the second time changes nothing
        assert same_bag(norm_rows(add_months_of_purchases(later, grown).collect()), expected)


def test_features_equal_the_training_set_at_the_same_cutoff(spark, data_root, scratch_dir):
    # With one more purchase, made up to lie exactly six months after a month start,
    # the training set is cut at that month start too.
    fact = jobs.current_order_fact(spark, f"{data_root}/sf0.001").where("purchased_at < '2018-07-01'")
    last = fact.orderBy("order_id", "order_item_id", "review_score").limit(1).withColumn(
        "purchased_at", F.lit("2018-07-01").cast("timestamp_ntz")
    )
    fact = fact.union(last.withColumns({"order_id": F.lit("the last order"), "customer_unique_id": F.lit("a new person")}))
    history = add_months_of_purchases(fact, scratch_dir).where("cutoff = '2018-01-01'").drop("cutoff")
    assert same_bag(norm_rows(history.collect()), norm_rows(customer_features(fact).collect()))


def test_a_history_of_nothing_is_empty(spark, data_root, scratch_dir):
    fact = jobs.current_order_fact(spark, f"{data_root}/sf0.001").where("false")
    assert add_months_of_purchases(fact, scratch_dir).collect() == []
