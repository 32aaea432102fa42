"""Customers followed over time: portraits, retention by month of first order, and the way from registration to orders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import month_start, ts_lit
from salesmart.operators.sales import MONEY

PORTRAIT_DAYS = (7, 15, 30, 90)
FIRST_ORDER_DAYS = 30


def customer_portrait(orders: DataFrame, as_of: dt.datetime, spans: Sequence[int] = PORTRAIT_DAYS) -> DataFrame:
    """Per customer, first and last order day, and orders and gross value in all and over the last days before ``as_of``.

    ``orders`` is current state; only orders settled before ``as_of`` count.
    """
    settled = F.col("settlement_time")
    recent = {n: settled >= ts_lit(as_of - dt.timedelta(days=n)) for n in spans}
    return orders.filter(settled < ts_lit(as_of)).groupBy("store_id").agg(
        F.to_date(F.min(settled)).alias("first_order_date"), F.to_date(F.max(settled)).alias("last_order_date"),
        *[F.count_if(inside).alias(f"orders_within_{n}") for n, inside in recent.items()],
        F.count("*").alias("orders_count"),
        *[F.sum(F.when(inside, F.col("money")).otherwise(F.lit(0))).cast(MONEY).alias(f"gmv_within_{n}")
          for n, inside in recent.items()],
        F.sum("money").cast(MONEY).alias("gmv_sum"))


def new_customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and later month: the cohort's size and how many of it ordered in that month.

    ``orders`` is current state. Orders shrink to the distinct months of each customer (a set
    bounded by the calendar) before cohorts are formed; months without a return count 0.
    """
    months = (orders.filter(F.col("settlement_time").isNotNull()).groupBy("store_id")
              .agg(F.collect_set(month_start("settlement_time")).alias("months"))
              .select(F.array_min("months").alias("cohort"), "months"))
    active = (months.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month")
              .agg(F.count("*").alias("retained")))
    # A customer is active in its own first month, so that month's count is the cohort's size.
    sizes = active.filter(F.col("month") == F.col("cohort")).select("cohort", F.col("retained").alias("customers"))
    last = active.agg(F.max("month")).scalar()
    grid = sizes.select("cohort", "customers",
                        F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    retained = F.coalesce("retained", F.lit(0))
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("month_no"), "customers",
        retained.cast("bigint").alias("retained"),
        (retained.cast("decimal(18,0)") / F.col("customers").cast("decimal(18,0)")).cast("decimal(5,4)").alias("rate"))


def registration_funnel(stores: DataFrame, orders: DataFrame, days: int = FIRST_ORDER_DAYS) -> DataFrame:
    """Per branch and month of registration: customers registered, activated, and with a first order (soon).

    ``stores`` and ``orders`` are current state.
    """
    first = (orders.filter(F.col("settlement_time").isNotNull()).groupBy(F.col("store_id").alias("id"))
             .agg(F.min("settlement_time").alias("first_order")))
    soon = F.col("first_order") < F.col("created_at") + F.make_dt_interval(F.lit(days))
    return stores.join(first, "id", "left").groupBy("dc_id", month_start("created_at").alias("month")).agg(
        F.count("*").alias("registered"), F.count("activated_at").alias("activated"),
        F.count("first_order").alias("ordered"), F.count_if(soon).alias(f"ordered_{days}"))
