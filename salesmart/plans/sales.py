"""Sales reports over the signed ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import sales as ops
from salesmart.plans.common import (MONTH_END, MONTH_START, RUN_TIME, current_orders, ledger, stores_created_in,
                                    subsidiaries, visits_feed)
from salesmart.sources.tables import Tables


def signed_sales_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines of settled orders and counted returns, signed, with value and profit."""
    return ledger(Tables(spark, folder)).select(*ops.LEDGER_COLUMNS)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, returns and profit per day, customer, product, branch and rep."""
    return ops.daily_sales(ledger(Tables(spark, folder)))


def branch_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales value and profit per branch and day, with orders and customers sold to."""
    t = Tables(spark, folder)
    return ops.branch_daily_sales(ledger(t), t.branches)


def category_pivot_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch and month: active customer-days and sales of each of the nine categories as columns."""
    return ops.category_pivot_by_branch(ops.daily_sales(ledger(Tables(spark, folder))))


def top_products_by_category(spark: SparkSession, folder: str, start: dt.datetime = MONTH_START,
                             end: dt.datetime = MONTH_END, top: int = 20) -> DataFrame:
    """The top products by sales value in each category over a period."""
    t = Tables(spark, folder)
    return ops.top_products_by_category(ledger(t, start, end), t.products, start, end, top)


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Returned share of each product's sales value and its leading return reason."""
    return ops.product_return_rates(ledger(Tables(spark, folder)))


def roster(t: Tables, role: int = 3, status: str = "enabled") -> DataFrame:
    """Enabled sales reps with their subsidiary name."""
    reps = t.employees.filter((F.col("status") == status) & F.array_contains("role_ids", role))
    subs = subsidiaries(t)
    return reps.join(subs, "sub_id", "left").select(F.col("sub_name").alias("subsidiary"),
                                                    F.col("id").alias("serviceman_id"),
                                                    F.col("name").alias("serviceman_name"))


def rep_scorecard(spark: SparkSession, folder: str, t0: dt.datetime = RUN_TIME) -> DataFrame:
    """Weekly scorecard per enabled rep: sales value and profit, visits and registrations."""
    t = Tables(spark, folder)
    periods = ops.scorecard_periods(t0)
    lo, hi = periods["last_week"][0], periods["this_week"][1]
    regs = stores_created_in(t, lo, hi, "serviceman_id", "created_at").select("serviceman_id", "created_at")
    return ops.rep_scorecard(ledger(t, lo, hi), visits_feed(t, lo, hi), regs, roster(t), t0)


def rep_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers ordered from and visited per rep and month."""
    t = Tables(spark, folder)
    return ops.rep_reach(current_orders(t, "serviceman_id", "created_at", "store_id"), t.visit_items)


def delivery_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per branch and distance band."""
    return ops.delivery_time_percentiles(Tables(spark, folder).delivery_receipts)


__all__ = ["signed_sales_ledger", "daily_sales", "branch_daily_sales", "category_pivot_by_branch",
           "top_products_by_category", "product_return_rates", "rep_scorecard", "rep_reach_approx",
           "delivery_time_percentiles", "rep_monthly_sales", "pricing_coverage", "return_reason_summary"]


def rep_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales, returns, net value, profit, orders and customers per rep."""
    return ops.rep_monthly_sales(ledger(Tables(spark, folder)))


def pricing_coverage(spark: SparkSession, folder: str, start: dt.datetime = MONTH_START,
                     end: dt.datetime = MONTH_END) -> DataFrame:
    """Products on each customer's active price lists, and how many of them sold in a period."""
    t = Tables(spark, folder)
    return ops.pricing_coverage(t.price_lists, t.price_list_items, ledger(t, start, end))


def return_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counted returns per month and reason, with the value returned and the products involved."""
    return ops.return_reason_summary(ledger(Tables(spark, folder)))
