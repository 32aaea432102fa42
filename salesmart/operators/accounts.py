"""Checks on customer accounts: agreed prices, changes of rep and positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import great_circle_km, ts_lit
from salesmart.operators.quality import parse_location

MONEY = "decimal(18,2)"
# Orders this many days before and after a handover are compared.
COMPARED_DAYS = 30


def agreed_ranges(price_lists: DataFrame, items: DataFrame) -> DataFrame:
    """store_id, product_id, since, until, lowest, highest: the range of prices on a customer's active lists over time.

    Prices only ever join a list, so a new range begins only when one falls outside the range before it.
    """
    active = price_lists.filter(F.col("status") == "START").select(F.col("id").alias("parent_id"), "store_id")
    key = ["store_id", "product_id"]
    prices = items.filter("price is not null").join(active, "parent_id").groupBy(*key, F.col("created_at").alias("since")).agg(
        F.min("price").alias("lowest"), F.max("price").alias("highest"))
    order = Window.partitionBy(*key).orderBy("since")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = prices.select(*key, "since", F.min("lowest").over(so_far).alias("lowest"), F.max("highest").over(so_far).alias("highest"))
    bounds = F.struct("lowest", "highest")
    ranges = ranges.withColumn("same", bounds.eqNullSafe(F.lag(bounds).over(order))).filter("not same").drop("same")
    return ranges.withColumn("until", F.lead("since").over(order))


def price_agreement_check(price_lists: DataFrame, items: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer and product: lines sold, how many of them below or above all agreed prices, and the money involved.

    A line is held against the prices that were on the customer's active lists when it was ordered;
    lines without one are left out.
    """
    sold = lines.join(orders.select(F.col("id").alias("parent_id"), "store_id", "created_at"), "parent_id")
    ranges = agreed_ranges(price_lists, items)
    in_force = (F.col("created_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("created_at") < F.col("until")))
    held = sold.join(ranges, ["store_id", "product_id"]).filter(in_force)
    price, quantity = F.col("real_unit_price"), F.coalesce("real_ud_quantity", F.lit(0))
    below, above = price < F.col("lowest"), price > F.col("highest")
    none = F.lit(0)
    return held.groupBy("store_id", "product_id").agg(
        F.count("*").alias("lines"), F.count_if(below).alias("below"), F.count_if(above).alias("above"),
        F.coalesce(F.sum(F.when(below, (F.col("lowest") - price) * quantity)), none).cast(MONEY).alias("undercharged"),
        F.coalesce(F.sum(F.when(above, (price - F.col("highest")) * quantity)), none).cast(MONEY).alias("overcharged"))


def handovers(stores: DataFrame) -> DataFrame:
    """store_id, handed_at, old_rep, new_rep for each version of a customer with another rep than the version before.

    Versions without a rep don't count. They are compared within days first, then across days, so
    that a customer with very many versions is spread over the tasks.
    """
    versions = stores.filter("serviceman_id <> 0").groupBy(F.col("id").alias("store_id"), F.col("updated_at").alias("handed_at")).agg(
        F.max("serviceman_id").alias("new_rep")).withColumn("day", F.to_date("handed_at"))
    days = versions.groupBy("store_id", "day").agg(F.max_by("new_rep", "handed_at").alias("last"))
    days = days.select("store_id", "day", F.lag("last").over(Window.partitionBy("store_id").orderBy("day")).alias("day_before"))
    earlier = F.lag("new_rep").over(Window.partitionBy("store_id", "day").orderBy("handed_at"))
    return (versions.withColumn("earlier", earlier).join(days, ["store_id", "day"])
            .select("store_id", "handed_at", F.coalesce("earlier", "day_before").alias("old_rep"), "new_rep")
            .filter("old_rep <> new_rep"))


def handover_impact(stores: DataFrame, orders: DataFrame, run_time: dt.datetime, days: int = COMPARED_DAYS) -> DataFrame:
    """Per handover: the customer's settled orders and their money in the ``days`` before and after it.

    Each figure is the difference of two running totals, one at each end of its period. Totals run
    over days first and within a day only up to the moment asked for, so handovers and orders never
    meet one by one. Handovers whose later period isn't over at ``run_time`` are left out.
    """
    span = F.make_dt_interval(F.lit(days))
    handed = handovers(stores).filter(F.col("handed_at") <= ts_lit(run_time - dt.timedelta(days=days)))
    # Weight of the running total at the start of the first period, between the two, and at the end of the second.
    ends = F.array(*[F.struct((F.col("handed_at") + shift).alias("at"), F.lit(before).alias("before"), F.lit(after).alias("after"))
                     for shift, before, after in ((-span, -1, 0), (span * 0, 1, -1), (span, 0, 1))])
    asked = handed.select("store_id", F.struct("handed_at", "old_rep", "new_rep").alias("handover"), F.explode(ends).alias("end"))
    asked = asked.select("store_id", F.col("end.at").alias("at"), F.lit(0).alias("n"), F.lit(0).cast(MONEY).alias("money"),
                         "handover", "end.before", "end.after")
    settled = orders.filter("settlement_time is not null").join(handed.select("store_id").distinct(), "store_id", "left_semi")
    moments = asked.unionByName(settled.select(
        "store_id", F.col("settlement_time").alias("at"), F.lit(1).alias("n"), F.coalesce("money", F.lit(0)).cast(MONEY).alias("money")),
        allowMissingColumns=True).withColumn("day", F.to_date("at"))

    # An order at the very moment asked for comes after it.
    within = Window.partitionBy("store_id", "day").orderBy("at", F.col("handover").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = moments.groupBy("store_id", "day").agg(F.sum("n").alias("n"), F.sum("money").alias("money")).select(
        "store_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("money").over(earlier), F.lit(0)).alias("money_before"))
    totals = (moments.withColumn("n", F.sum("n").over(within)).withColumn("money", F.sum("money").over(within))
              .filter("handover is not null").join(per_day, ["store_id", "day"]))
    n, money = F.col("n") + F.col("n_before"), F.col("money") + F.col("money_before")
    return totals.groupBy("store_id", "handover").agg(
        F.sum(n * F.col("before")).alias("orders_before"), F.sum(n * F.col("after")).alias("orders_after"),
        F.sum(money * F.col("before")).cast(MONEY).alias("gmv_before"),
        F.sum(money * F.col("after")).cast(MONEY).alias("gmv_after")).select(
        "store_id", "handover.*", "orders_before", "orders_after", "gmv_before", "gmv_after")


def customer_location_check(stores: DataFrame, receipts: DataFrame) -> DataFrame:
    """Where couriers stood when they delivered to each customer (the median), against its recorded position.

    The exact median keeps each distinct coordinate once with its count, so it needs no more memory
    for a customer with very many deliveries than for the spots they were made at.
    """
    lng, lat, well_formed = parse_location()
    read = receipts.select("store_id", lng.alias("lng"), lat.alias("lat"), well_formed.alias("ok")).filter("ok")

    def median(c: str):
        # In millionths of a degree the mean of the two middle values is exact.
        return (F.round(F.percentile((F.col(c) * 1000000).cast("long"), F.lit(0.5))).cast("decimal(18,0)") / 1000000).cast("decimal(9,6)")

    stood = read.filter("lng is not null and lat is not null").groupBy("store_id").agg(
        F.count("*").alias("deliveries"), median("lng").alias("lng"), median("lat").alias("lat"))
    known = stores.select(F.col("id").alias("store_id"), F.col("lng").alias("own_lng"), F.col("lat").alias("own_lat"))
    return stood.join(known, "store_id").select(
        "store_id", "deliveries", "lng", "lat", (F.col("own_lng").isNull() | F.col("own_lat").isNull()).alias("missing"),
        great_circle_km("lat", "lng", "own_lat", "own_lng").cast("double").alias("offset_km"))
