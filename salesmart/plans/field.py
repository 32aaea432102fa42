"""Reports on visits to customers and on delivery routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import field as ops
from salesmart.plans.common import current_lines, current_orders, visits_feed
from salesmart.sources.tables import Tables


def visit_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each rep's visits an order follows within a week, per month, and what those orders are worth."""
    t = Tables(spark, folder)
    orders = current_orders(t, "store_id", "created_at", "money", "settlement_time").filter("settlement_time is not null")
    return ops.visit_conversion(visits_feed(t), orders)


def route_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """The daily load of every delivery route in stops, orders, weight and value."""
    t = Tables(spark, folder)
    return ops.route_daily_load(t.store_routes, current_orders(t, "store_id", "status", "delivery_time"),
                                current_lines(t, "parent_id", "product_id", "real_ud_quantity", "real_unit_price"), t.products)
