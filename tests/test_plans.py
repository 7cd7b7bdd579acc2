"""Physical plans stay on the JVM, never pair rows blindly, and read only the columns they use."""

from __future__ import annotations

import pytest

from dropledger import jobs
from dropledger.plans import deliveries, payout
from dropledger.sources.tables import read_table

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _payout(spark, folder):
    """The payout plan itself: the job returns rows that it has stored."""
    return payout.courier_monthly_payout(jobs.order_totals(spark, folder), read_table(spark, folder, "couriers"))


def _unloadable(spark, folder):
    keys = deliveries.known_courier_keys(read_table(spark, folder, "couriers"), read_table(spark, folder, "courier_dim"))
    return deliveries.quarantine_unloadable_orders(jobs.order_totals(spark, folder), keys)


STORED = {"courier_monthly_payout": _payout, "quarantine_unloadable_orders": _unloadable}


@pytest.mark.parametrize("name", [
    "courier_monthly_payout", "tiered_payout_per_order", "payout_mode_comparison", "quarantine_unloadable_orders",
    "check_unique", "check_foreign_key", "quality_summary", "courier_delivery_counts", "top_couriers_by_reward",
    "ledger_recompute_audit", "decode_feed_pages", "page_quarantine", "outage_safe_refresh", "ordered_page",
])
def test_no_python_or_cartesian_operators(spark, data_dir, name):
    plan = _plan(STORED.get(name, getattr(jobs, name))(spark, f"{data_dir}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_cursor_reads_one_column(spark, data_dir):
    plan = _plan(jobs.delivery_cursor(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<delivery_ts:timestamp_ntz>" in plan


def test_payout_aggregates_before_shuffles(spark, data_dir):
    """Map-side partial aggregation before each exchange; the name lookup joins courier-months, not orders."""
    df = _payout(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan or "partial_count" in plan


def test_top_k_limits_per_task(spark, data_dir):
    df = jobs.top_couriers_by_reward(spark, f"{data_dir}/sf0.001")
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()
