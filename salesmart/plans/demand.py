"""Forecasts for purchasing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import demand as ops
from salesmart.plans.common import current_lines, current_orders
from salesmart.sources.tables import Tables

FORECAST_START = dt.datetime(2026, 6, 17)


def demand_forecast(spark: SparkSession, folder: str, start: dt.datetime = FORECAST_START) -> DataFrame:
    """Units of every product that customers will order on each of the next 14 days."""
    t = Tables(spark, folder)
    return ops.demand_forecast(current_orders(t, "created_at"), current_lines(t, "parent_id", "product_id", "quantity", "un"), start)
