"""What happens at the customer's: visits that lead to orders, and the load of delivery routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# An order counts as a result of a visit for this many days.
FOLLOW_DAYS = 7


def visit_conversion(visits: DataFrame, orders: DataFrame, days: int = FOLLOW_DAYS) -> DataFrame:
    """Per rep and month: visits, those that an order of the customer follows, and these orders' count and money.

    Visits (serviceman_id, data_id, visit_time) and orders (id, store_id, created_at, money) never
    meet one by one. On all days between the first and the last of the period any order follows any
    visit, and on the border days the earliest and latest time of a day decide. So each side is
    joined with one row per day of the other, and a customer with very many of both costs no more.
    """
    span = F.make_dt_interval(F.lit(days))
    told = visits.filter("visit_time is not null").groupBy("serviceman_id", F.col("data_id").alias("store_id"), "visit_time").agg(
        F.count("*").alias("n"))
    told = told.withColumn("day", F.to_date("visit_time")).withColumn("month", F.trunc("visit_time", "month"))

    order_days = orders.groupBy("store_id", F.to_date("created_at").alias("order_day")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    ahead = told.withColumn("order_day", F.explode(F.sequence("day", F.date_add("day", days))))
    in_time = (F.col("last") >= F.col("visit_time")) & (F.col("first") < F.col("visit_time") + span)
    followed = ahead.join(order_days, ["store_id", "order_day"]).filter(in_time).select(
        "serviceman_id", "store_id", "visit_time", "month", "n").distinct()

    visit_days = told.groupBy("serviceman_id", "month", "store_id", F.col("day").alias("visit_day")).agg(
        F.min("visit_time").alias("first"), F.max("visit_time").alias("last"))
    behind = orders.select("id", "store_id", "created_at", "money", F.explode(F.sequence(
        F.date_sub("created_at", days), F.to_date("created_at"))).alias("visit_day"))
    after = (F.col("first") <= F.col("created_at")) & (F.col("last") > F.col("created_at") - span)
    won = behind.join(visit_days, ["store_id", "visit_day"]).filter(after).select("serviceman_id", "month", "id", "money").distinct()

    none = F.lit(0)
    parts = (told.select("serviceman_id", "month", "n", none.alias("f"), none.alias("o"), none.cast(MONEY).alias("m"))
             .unionByName(followed.select("serviceman_id", "month", none.alias("n"), F.col("n").alias("f"), none.alias("o"),
                                          none.cast(MONEY).alias("m")))
             .unionByName(won.select("serviceman_id", "month", none.alias("n"), none.alias("f"), F.lit(1).alias("o"),
                                     F.coalesce("money", none).cast(MONEY).alias("m"))))
    totals = parts.groupBy("serviceman_id", "month").agg(F.sum("n").alias("visits"), F.sum("f").alias("followed"),
                                                         F.sum("o").alias("orders"), F.sum("m").cast(MONEY).alias("money"))
    rate = F.round(F.col("followed").cast("decimal(18,0)") / F.col("visits").cast("decimal(18,0)"), 4).cast("decimal(5,4)")
    return totals.select("serviceman_id", "month", "visits", "followed", rate.alias("rate"), "orders", "money")


def route_daily_load(routes: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Stops, orders, weight and value that each delivery route carried per day.

    Goods sold by the half kilogram weigh half their quantity, others their unit weight; lines
    without a known weight are counted in ``unweighed``. Customers without a route form one.
    """
    delivered = orders.filter(F.col("status").isin("DELIVERED", "RECEIVED", "DONE") & F.col("delivery_time").isNotNull()).select(
        F.col("id").alias("parent_id"), "store_id", F.to_date("delivery_time").alias("day"))
    quantity = F.coalesce("real_ud_quantity", F.lit(0))
    goods = products.select(F.col("id").alias("product_id"), "ud", "weight")
    weight = F.when(F.col("ud") == "斤", F.round(quantity / 2, 4)).otherwise(F.round(quantity * F.col("weight"), 4))
    # Added up per order first, so that the many lines of a best seller don't travel to the routes.
    loads = lines.join(goods, "product_id", "left").groupBy("parent_id").agg(
        F.sum(weight).alias("weight"), F.count_if(weight.isNull()).alias("unweighed"),
        F.sum(F.col("real_unit_price") * quantity).alias("value"))
    stops = (delivered.join(loads, "parent_id", "left")
             .groupBy("store_id", "day").agg(F.count("*").alias("orders"), F.sum("weight").alias("weight"),
                                             F.sum("unweighed").alias("unweighed"), F.sum("value").alias("value"))
             .join(routes.select("store_id", "delivery_route_id"), "store_id", "left"))
    return stops.groupBy("delivery_route_id", "day").agg(
        F.count("store_id").alias("stops"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("decimal(18,4)").alias("weight_kg"),
        F.coalesce(F.sum("unweighed"), F.lit(0)).alias("unweighed"),
        F.round(F.coalesce(F.sum("value"), F.lit(0)), 2).cast(MONEY).alias("value"))
