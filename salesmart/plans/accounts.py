"""Checks on customer accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import accounts as ops
from salesmart.operators.changefeed import latest_of
from salesmart.operators.sales import in_period
from salesmart.plans.common import MONTH_END, MONTH_START, RUN_TIME, current_orders, current_stores
from salesmart.sources.tables import Tables


def price_agreement_check(spark: SparkSession, folder: str, start: dt.datetime = MONTH_START,
                          end: dt.datetime = MONTH_END) -> DataFrame:
    """Products sold to customers below or above the prices on their active price lists, with the money involved."""
    t = Tables(spark, folder)
    settled = in_period("settlement_time", start, end)
    orders = latest_of(t.shop_orders, t.shop_orders.filter(settled), columns=["store_id", "created_at", "settlement_time"]).filter(settled)
    of_orders = t.order_lines.select("id", "parent_id").join(orders.select(F.col("id").alias("parent_id")), "parent_id", "left_semi")
    lines = latest_of(t.order_lines, of_orders, columns=["parent_id", "product_id", "real_unit_price", "real_ud_quantity"])
    return ops.price_agreement_check(t.price_lists, t.price_list_items, orders, lines.drop("updated_at"))


def handover_impact(spark: SparkSession, folder: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """What each customer bought in the 30 days before and after it passed to another rep."""
    t = Tables(spark, folder)
    return ops.handover_impact(t.stores, current_orders(t, "store_id", "settlement_time", "money"), run_time)


def customer_location_check(spark: SparkSession, folder: str) -> DataFrame:
    """Customers located from where couriers stood, to fill missing coordinates and find wrong ones."""
    t = Tables(spark, folder)
    return ops.customer_location_check(current_stores(t, "lng", "lat"), t.delivery_receipts)
