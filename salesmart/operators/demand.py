"""Demand for products over the coming days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import ts_lit

HORIZON_DAYS = 14
# A product's level is its mean over this many weeks, or over the whole history if that is shorter.
LEVEL_WEEKS = 8


def demand_forecast(orders: DataFrame, lines: DataFrame, start: dt.datetime, days: int = HORIZON_DAYS,
                    weeks: int = LEVEL_WEEKS) -> DataFrame:
    """Units of each product expected on each of the ``days`` from ``start`` on.

    A product's mean daily units over the last weeks, times how the day of the week stands to the
    mean day in all products together: single products sell too rarely to show a week's course of
    their own. Only orders created before ``start`` count.
    """
    past = orders.filter(F.col("created_at") < ts_lit(start)).select(F.col("id").alias("parent_id"), "created_at")
    since = past.agg(F.min("created_at")).first()[0] or start
    weeks = min(weeks, max(1, (start - since).days // 7))
    recent = F.col("created_at") >= ts_lit(start - dt.timedelta(weeks=weeks))
    # Days are counted back from the start, so that each place in the week comes up once per week.
    place = F.pmod(F.floor(F.timestamp_diff("SECOND", ts_lit(start), F.col("created_at")) / 86400), F.lit(7)).cast("int")
    units = lines.join(past, "parent_id").groupBy("product_id", place.alias("place")).agg(
        F.coalesce(F.sum(F.when(recent, (F.col("quantity") * F.col("un")).cast("double"))), F.lit(0.0)).alias("units"))

    # Seven rows at most.
    course = {row["place"]: row["units"] for row in units.groupBy("place").agg(F.sum("units").alias("units")).collect()}
    mean = sum(course.values()) / 7
    shares = F.array(*[F.lit(course.get(i, 0.0) / mean if mean else 0.0) for i in range(7)])
    levels = units.groupBy("product_id").agg((F.sum("units") / (7 * weeks)).alias("level"))
    ahead = levels.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    return ahead.select("product_id", F.date_add(F.lit(start.date()), F.col("ahead")).alias("day"),
                        F.greatest(F.col("level") * shares[F.col("ahead") % 7], F.lit(0.0)).alias("quantity"))
