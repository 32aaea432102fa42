"""Customer reports: order events, visits, base, lifecycle, transfers, loyalty and the monthly report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import cohorts, customers as ops
from salesmart.operators.sales import daily_sales as daily_of, pricing_coverage
from salesmart.plans.common import (MONTH_END, MONTH_START, RUN_TIME, current_orders, current_stores, ledger,
                                    visits_feed)
from salesmart.sources.tables import Tables

EVENT_COLUMNS = ("store_id", "serviceman_id", "dc_id", "settlement_time")
BASE_COLUMNS = ("name", "dc_id", "serviceman_id", "level", "status", "flow_type", "enable", "business_type", "tags")


def _month_daily(t: Tables, p0: dt.datetime, p1: dt.datetime) -> DataFrame:
    """Daily-sales rows of a period; the ledger is cut to the period before aggregation."""
    return daily_of(ledger(t, p0, p1))


def customer_order_events(spark: SparkSession, folder: str, p0: dt.datetime = MONTH_START,
                          p1: dt.datetime = MONTH_END) -> DataFrame:
    """Per customer: first-ever order, last order before the period, first and last within it."""
    return ops.customer_order_events(current_orders(Tables(spark, folder), *EVENT_COLUMNS), p0, p1)


def monthly_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per rep, customer and month from visit records and in-person follow-ups."""
    return ops.monthly_visits(visits_feed(Tables(spark, folder)))


def customer_base(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers in scope with org path, owning rep, collapsed roles and tags."""
    t = Tables(spark, folder)
    return ops.customer_base(current_stores(t, *BASE_COLUMNS), t.employees, t.branches)


def employee_primary_role(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's primary role and sorted distinct role list."""
    return ops.employee_roles(Tables(spark, folder).employees)


def customer_lifecycle(spark: SparkSession, folder: str, p0: dt.datetime = MONTH_START,
                       p1: dt.datetime = MONTH_END) -> DataFrame:
    """New, won-back and lapsed customers of a month, with the primary role of the reps involved."""
    t = Tables(spark, folder)
    events = ops.customer_order_events(current_orders(t, *EVENT_COLUMNS), p0, p1)
    return ops.customer_lifecycle(events, t.employees, (p1 - dt.timedelta(days=1)).date())


def transfer_type(spark: SparkSession, folder: str, p0: dt.datetime = MONTH_START,
                  p1: dt.datetime = MONTH_END) -> DataFrame:
    """Customers whose active sales moved between branches or reps within a period."""
    return ops.transfer_type(_month_daily(Tables(spark, folder), p0, p1))


def sticky_customers(spark: SparkSession, folder: str, p0: dt.datetime = MONTH_START,
                     p1: dt.datetime = MONTH_END) -> DataFrame:
    """Loyal customers by active days, categories and spend against a subsidiary threshold."""
    t = Tables(spark, folder)
    return ops.sticky_customers(_month_daily(t, p0, p1), current_stores(t, "dc_id"), t.branches)


def owner_attributed_sales(spark: SparkSession, folder: str, p0: dt.datetime = MONTH_START,
                           p1: dt.datetime = MONTH_END) -> DataFrame:
    """Sales, profit and margin booked by each in-scope customer's current rep in a period."""
    t = Tables(spark, folder)
    base = ops.customer_base(current_stores(t, *BASE_COLUMNS), t.employees, t.branches)
    return ops.owner_attributed_sales(base, _month_daily(t, p0, p1))


def customer_portrait(spark: SparkSession, folder: str, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """First and last order of each customer, with orders and gross value over the last 7, 15, 30 and 90 days."""
    return cohorts.customer_portrait(current_orders(Tables(spark, folder), "store_id", "settlement_time", "money"),
                                     as_of)


def new_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new customers that order again in every later month."""
    return cohorts.new_customer_retention(current_orders(Tables(spark, folder), "store_id", "settlement_time"))


def registration_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Customers registered per branch and month, and how many were activated and ordered."""
    t = Tables(spark, folder)
    return cohorts.registration_funnel(current_stores(t, "dc_id", "created_at", "activated_at"),
                                       current_orders(t, "store_id", "settlement_time"))


def _visits_of_month(t: Tables, day: dt.datetime) -> DataFrame:
    """Visits per rep and customer in the month of ``day``; only that month's visit ids are collapsed."""
    m0 = dt.datetime(day.year, day.month, 1)
    m1 = dt.datetime(day.year + day.month // 12, day.month % 12 + 1, 1)
    return ops.monthly_visits(visits_feed(t, m0, m1)).filter(F.col("visit_month") == F.lit(m0.date()))


def owner_portfolio_report(spark: SparkSession, folder: str, p0: dt.datetime = MONTH_START,
                           p1: dt.datetime = MONTH_END) -> DataFrame:
    """Monthly statement per accountable owner: customers held, won, lapsed and priced, sales, profit and visits."""
    t = Tables(spark, folder)
    owners = ops.accountable_owners(t.employees, t.roles)
    stores = ops.with_accountable_owner(current_stores(t, *BASE_COLUMNS), owners)
    base = ops.customer_base(stores, t.employees, t.branches)
    daily = _month_daily(t, p0, p1)
    return ops.owner_portfolio(base, owners, customer_lifecycle(spark, folder, p0, p1),
                               pricing_coverage(t.price_lists, t.price_list_items, daily),
                               ops.owner_attributed_sales(base, daily), _visits_of_month(t, p0))


REPORT_COLUMNS = (
    ["subsidiary", "region", "branch", "serviceman_id", "serviceman_name", "roles",
     "label", "store_id", "store_name", "level", "tag_types", "tags",
     "has_pricing", "priced_products", "priced_products_sold",
     "activated_at", "first_order_time", "month_last_order_time", "lock_time",
     "owner_sales", "owner_profit", "owner_margin",
     "visits", "sticky", "sales", "active_days", "categories", "products", "category_orders"]
    + [f"orders_{k}" for k in range(1, 10)] + [f"sales_{k}" for k in range(1, 10)]
)


def customer_report(spark: SparkSession, folder: str, p0: dt.datetime = MONTH_START,
                    p1: dt.datetime = MONTH_END) -> DataFrame:
    """Monthly 47-column report on the labelled customers in scope whose rep is accountable for them.

    Every input is first reduced to one row per customer (or per customer and rep), then
    the report is a chain of left joins on ``store_id`` from the customer base.
    """
    t = Tables(spark, folder)
    stores = current_stores(t, *BASE_COLUMNS, "activated_at", "lock_time")
    owned = ops.with_accountable_owner(stores, ops.accountable_owners(t.employees, t.roles))
    base = ops.customer_base(owned, t.employees, t.branches)
    events = ops.customer_order_events(current_orders(t, *EVENT_COLUMNS), p0, p1)
    life = ops.customer_lifecycle(events, t.employees, (p1 - dt.timedelta(days=1)).date()).select("store_id",
                                                                                                   "label")
    daily = _month_daily(t, p0, p1)
    owner = ops.owner_attributed_sales(base, daily).select(
        "store_id", F.col("sales").alias("owner_sales"), F.col("profit").alias("owner_profit"),
        F.col("margin").alias("owner_margin"))
    visits = _visits_of_month(t, p0).select(F.col("data_id").alias("store_id"), "serviceman_id", "visit_num")
    loyal = ops.sticky_customers(daily, stores, t.branches).select("store_id", "sticky")
    totals = ops.loyalty(daily)
    pairs = daily.filter(ops.is_active()).groupBy("store_id").agg(
        F.count_distinct(F.struct("first_cate_id", "settlement_day")).alias("category_orders"))
    pivot = ops.customer_category_pivot(daily)
    pricing = pricing_coverage(t.price_lists, t.price_list_items, daily)
    times = stores.select(F.col("id").alias("store_id"), "activated_at", "lock_time")
    report = (
        base.join(life, "store_id")
        .join(events.select("store_id", "first_order_time", "month_last_order_time"), "store_id", "left")
        .join(times, "store_id", "left")
        .join(owner, "store_id", "left")
        .join(visits, ["store_id", "serviceman_id"], "left")
        .join(loyal, "store_id", "left")
        .join(totals, "store_id", "left")
        .join(pairs, "store_id", "left")
        .join(pivot, "store_id", "left")
        .withColumn("visits", F.coalesce("visit_num", F.lit(0)).cast("bigint"))
        .join(pricing, "store_id", "left")
        .withColumn("has_pricing", F.col("priced_products").isNotNull())
        .withColumn("priced_products", F.coalesce("priced_products", F.lit(0)))
        .withColumn("priced_products_sold", F.coalesce("sold_products", F.lit(0)))
    )
    return report.select(*REPORT_COLUMNS)
