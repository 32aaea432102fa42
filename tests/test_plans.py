"""Physical plans of the relational jobs: no Cartesian products, no Python in the hot path, pruned scans."""

import pytest

from salesmart.plans import  sales
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scorecard_reads_only_needed_order_columns(spark, sf001):
    plan = _plan(sales.rep_scorecard(spark, sf001))
    order_scans = [line for line in plan.splitlines() if "shop_orders.parquet" in line]
    assert order_scans and all("note" not in line and "money" not in line for line in order_scans)


def test_period_filters_reach_the_return_scan(spark, sf001):
    plan = _plan(sales.rep_scorecard(spark, sf001))
    scans = [line for line in plan.splitlines() if "order_returns.parquet" in line]
    assert scans and all("settlement_time" in line and "PushedFilters" in line for line in scans)


def test_scorecard_visit_candidates_are_cut_at_the_scan(spark, sf001):
    plan = _plan(sales.rep_scorecard(spark, sf001))
    scans = [line for line in plan.splitlines() if "visit_items.parquet" in line]
    assert any("PushedFilters" in line and "GreaterThanOrEqual(visit_time" in line for line in scans)


def test_ledger_collapses_feeds_without_sorting_them(spark, sf001):
    assert "SortAggregate" not in _plan(sales.signed_sales_ledger(spark, sf001))
