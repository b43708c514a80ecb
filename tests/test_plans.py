"""Plan properties: no Python UDF or pair-producing join in any batch job, and results that do not depend on
how rows are split into partitions."""

from __future__ import annotations

import pytest

from boxpulse import jobs
from tests.conftest import data_dir, rows_of

BATCH_JOBS = [
    "kpi_table", "us_market_kpis", "esuk_market_kpis", "fr_market_kpis", "live_subs_ranked",
    "live_subs_one_per_profile", "top_subscription_per_profile", "new_subs_by_type", "orders_by_store_mix",
    "order_store_signature", "cancellations_by_reason", "waitlist_joins", "approx_waitlist_joins",
    "approx_cancelled_subscriptions", "live_subs_ledger", "live_cohort_union", "new_subs_by_giftcard",
    "new_subs_by_giftcard_dedup", "orders_excluding_skus", "net_suspensions", "profile_suspension_balance",
    "never_shipped", "boxes_remaining", "giftcard_fanout_audit", "live_subs_order_lines", "fr_live_cohort",
    "new_subs_by_term", "orders_with_product", "net_cancellations", "net_balance", "current_cycle_boxes",
    "live_subs_by_term", "period_counts", "market_board", "us_summary_board", "all_markets_live",
    "target_attainment", "period_change", "tile_payloads", "daily_series", "monthly_series", "late_row_audit",
    "source_scan", "multi_market_scan",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_or_pair_join(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


@pytest.mark.parametrize("name", ["kpi_table", "late_row_audit", "daily_series", "live_cohort_union"])
def test_results_do_not_depend_on_partitioning(spark, name):
    root = data_dir("sf0.01")
    conf = spark.conf
    saved = {k: conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
                                      "spark.sql.adaptive.enabled")}
    results = []
    try:
        for partitions, split_bytes, adaptive in (("8", "134217728", "true"), ("1", "134217728", "false"),
                                                  ("13", "65536", "false"), ("3", "65536", "true")):
            conf.set("spark.sql.shuffle.partitions", partitions)
            conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
            conf.set("spark.sql.adaptive.enabled", adaptive)
            results.append(rows_of(getattr(jobs, name)(spark, root)))
    finally:
        for k, v in saved.items():
            conf.set(k, v)
    assert all(r == results[0] for r in results[1:])
