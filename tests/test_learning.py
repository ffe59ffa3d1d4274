"""Trained models meet their quality bars on held-out rows, and reruns agree."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import learning
from marketlake.session import warehouse_root
from marketlake.sources import read_table


def test_late_delivery_classifier_auc(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = learning.train_late_delivery_classifier(spark, folder)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability").evaluate(
        scored.select(F.col("is_late").cast("double").alias("label"), "probability")
    )
    assert auc >= 0.70
    probs = scored.agg(F.min("probability"), F.max("probability")).collect()[0]
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    assert scored.where(~learning.is_held_out("order_id")).count() == 0
    metrics = read_table(spark, f"{warehouse_root(spark, folder)}/models/late_delivery/metrics")
    assert metrics.count() == 1


def test_lifetime_value_regressor_beats_the_mean(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = learning.train_lifetime_value_regressor(spark, folder)
    row = read_table(spark, f"{warehouse_root(spark, folder)}/models/lifetime_value/metrics").collect()[0]
    assert row.holdout_mae <= row.baseline_mae
    assert scored.where(F.col("predicted_revenue") < 0).count() == 0


def test_repeat_purchase_classifier_is_deterministic(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first = sorted(learning.train_repeat_purchase_classifier(spark, folder).collect())
    second = sorted(learning.train_repeat_purchase_classifier(spark, folder).collect())
    assert first == second
    assert all(0.0 <= r.probability <= 1.0 for r in first)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_repeat_purchase_probabilities_are_calibrated(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    scored = learning.train_repeat_purchase_classifier(spark, folder)
    people = jobs.customer_features(spark, folder).where("customer_unique_id is not null")
    share = people.where(~learning.is_held_out("customer_unique_id")).agg(F.avg("will_return_in_6m")).first()[0]

    def log_loss(probability):
        return -F.avg(F.log(F.when(F.col("will_return_in_6m") == 1, probability).otherwise(1 - probability)))

    found = scored.agg(log_loss(F.col("probability")).alias("model"), log_loss(F.lit(share)).alias("share")).first()
    assert found.model <= 1.02 * found.share


def test_trees_take_any_number_of_categories(spark):
    # Made-up rows: every third of a hundred categories is late.
    data = spark.range(2000).select(
        F.hex("id").alias("key"), (F.col("id") % 100).cast("string").alias("place"),
        F.col("id").alias("n"), (F.col("id") % 100 % 3 == 0).alias("late"),
    )
    _, scored, _ = learning.train_classifier(data, "key", "late", ["n"], ["place"])
    assert scored.where((F.col("probability") > 0.5) != F.col("late")).count() == 0
