"""Plan shape: no Python in the hot path, no cartesian products, pruned scans,
broadcasts only behind a size check, and no window over a whole person."""

from __future__ import annotations

import pytest

from marketlake import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["order_fact", "customer_features", "customer_lifetime_value", "delivery_performance",
     "revenue_by_state", "top_customers", "category_review_extremes", "seller_delivery_scorecard",
     "raw_key_checks", "raw_exact_duplicates"],
)
def test_no_python_udf_no_cartesian_product(spark, data_root, name):
    build = {
        "order_fact": jobs.build_order_fact,
        "delivery_performance": jobs.build_delivery_performance,
    }.get(name)
    df = build(spark, f"{data_root}/sf0.001") if build else _lazy(name, spark, f"{data_root}/sf0.001")
    plan = plan_of(df)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def _lazy(name, spark, folder):
    from marketlake.plans import marts, reports

    fact = jobs.build_order_fact(spark, folder)
    if name in ("customer_features", "customer_lifetime_value"):
        return getattr(marts, name)(fact)
    if name in ("seller_delivery_scorecard", "raw_key_checks", "raw_exact_duplicates"):
        return getattr(jobs, name)(spark, folder)
    return getattr(reports, name)(fact)


def test_customer_features_use_no_window(spark, data_root):
    df = _lazy("customer_features", spark, f"{data_root}/sf0.001")
    assert "Window" not in plan_of(df)


def test_fact_scan_reads_only_needed_columns(spark, data_root):
    from marketlake.plans import reports

    df = reports.monthly_revenue(jobs.build_order_fact(spark, f"{data_root}/sf0.001"))
    plan = plan_of(df)
    assert "review_comment_message" not in plan
    assert "freight_value" not in plan


def test_small_dimensions_are_broadcast_without_counting_them(spark, data_root):
    plan = plan_of(jobs.build_order_fact(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "Limit" not in plan


def test_city_names_are_respelled_after_summing_up(spark, data_root):
    plan = jobs.city_supply_and_demand(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    respelled = plan.split("ArrowEvalPython")[1:]
    assert len(respelled) == 2 and all("Aggregate" in rest for rest in respelled)
