"""Warehouse models: the order fact and the customer dimension.

Both are single Catalyst plans. The order fact joins lines to their settled orders, the
delivery receipt and the product, then left-joins finished returns on (order, product). The returned quantity per (order, product) is a window over
the returns alone, so unreturned lines never share one skewed NULL partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import (composite_key, distance_band, great_circle_km, line_weight,
                                         repair_zero_datetime, ts_lit)
from salesmart.operators.quality import parse_location

# Tag type given to a customer without tags.
DEFAULT_TAG_TYPE = (21, "其他（零售/食堂/饮品）")

# Order statuses that, without a settlement time, make an order invalid for first/last order.
VOID_STATUSES = ["CANCELED", "EXPIRED"]

FACT_COLUMNS = [
    "composite_id", "settlement_date", "settlement_time", "delivery_date", "delivery_time", "receive_date",
    "receive_time", "sort_date", "sort_time", "return_settlement_date", "return_settlement_time", "order_id",
    "order_return_id", "dc_id", "store_id", "product_id", "site_id", "delivery_id", "order_status", "return_reason",
    "serviceman_id", "deliveryman_id", "sortman_id", "deliveryman_lng", "deliveryman_lat", "delivery_bonus",
    "delivery_gettime", "delivery_starttime", "delivery_endtime", "outbound_time", "delivery_distance",
    "order_unit_price", "order_ud_quantity", "order_deposit", "unit_price", "unit_cost", "ud_quantity",
    "return_ud_quantity", "weight", "orders_created_time", "orders_updated_time",
]

FACT_KEY = ["order_id", "product_id", "order_return_id"]


def order_fact(orders: DataFrame, lines: DataFrame, receipts: DataFrame, returns: DataFrame,
               products: DataFrame) -> DataFrame:
    """The 41-column fact of ``orders`` at (order, line, finished return) grain.

    ``orders`` and ``lines`` are current state. Identical output rows are kept once.
    """
    o = orders.select(
        F.col("id").alias("order_id"), "store_id", "dc_id", "site_id", "serviceman_id", "delivery_receipt_id",
        F.col("status").alias("order_status"), "settlement_time", "delivery_time", "receive_time",
        F.col("created_at").alias("orders_created_time"), F.col("updated_at").alias("orders_updated_time"))
    lng, lat, _ = parse_location()
    r = receipts.select(F.col("id").alias("delivery_receipt_id"), "deliveryman_id", "deliver_bonus", "claim_time",
                        "delivery_start", "delivery_end", "outbound_time", "distance",
                        lng.alias("deliveryman_lng"), lat.alias("deliveryman_lat"))
    p = products.select(F.col("id").alias("product_id"), "ud", F.col("weight").alias("unit_weight"))
    by_item = Window.partitionBy("order_id", "product_id")
    fin = returns.filter(F.col("status") == "finished").select(
        "order_id", "product_id", F.col("id").alias("order_return_id"), F.col("note").alias("return_reason"),
        F.col("settlement_time").alias("return_settlement_time"),
        F.sum(F.coalesce("ud_quantity", F.lit(0))).over(by_item).alias("returned"))
    ln = lines.select(F.col("parent_id").alias("order_id"), "product_id", "un", "quantity", "real_ud_quantity",
                      "unit_price", "real_unit_price", "unit_cost", "deposit", "sorter", "sort_time")
    joined = (ln.join(o, "order_id").join(r, "delivery_receipt_id").join(p, "product_id")
              .join(fin, ["order_id", "product_id"], "left"))
    ud = F.coalesce("real_ud_quantity", F.lit(0))
    receive = repair_zero_datetime("receive_time")
    fact = joined.select(
        composite_key(["order_id", "delivery_receipt_id", "store_id", "product_id", "order_return_id"])
        .alias("composite_id"),
        F.to_date("settlement_time").alias("settlement_date"), "settlement_time",
        F.to_date("delivery_time").alias("delivery_date"), "delivery_time",
        F.to_date(receive).alias("receive_date"), receive.alias("receive_time"),
        F.to_date("sort_time").alias("sort_date"), "sort_time",
        F.to_date("return_settlement_time").alias("return_settlement_date"), "return_settlement_time",
        "order_id", "order_return_id", "dc_id", "store_id", "product_id", "site_id",
        F.col("delivery_receipt_id").alias("delivery_id"), "order_status", "return_reason", "serviceman_id",
        "deliveryman_id", F.col("sorter").alias("sortman_id"), "deliveryman_lng", "deliveryman_lat",
        F.col("deliver_bonus").cast("decimal(10,2)").alias("delivery_bonus"),
        F.col("claim_time").alias("delivery_gettime"), F.col("delivery_start").alias("delivery_starttime"),
        F.col("delivery_end").alias("delivery_endtime"), "outbound_time",
        distance_band("distance").alias("delivery_distance"),
        F.col("unit_price").cast("decimal(10,4)").alias("order_unit_price"),
        (F.coalesce("quantity", F.lit(0)) * F.coalesce("un", F.lit(0))).cast("decimal(10,2)")
        .alias("order_ud_quantity"),
        F.coalesce("deposit", F.lit(0)).cast("decimal(10,2)").alias("order_deposit"),
        F.col("real_unit_price").cast("decimal(10,4)").alias("unit_price"),
        F.col("unit_cost").cast("decimal(10,2)").alias("unit_cost"),
        ud.cast("decimal(10,2)").alias("ud_quantity"),
        F.coalesce("returned", F.lit(0)).cast("decimal(10,2)").alias("return_ud_quantity"),
        line_weight("ud", ud, "unit_weight").alias("weight"),
        "orders_created_time", "orders_updated_time",
    )
    return fact.distinct()


DIMENSION_COLUMNS = [
    "tag_id", "tag_name", "store_id", "store_name", "registratman_id", "first_serviceman_id", "last_serviceman_id",
    "previous_serviceman_id", "serviceman_id", "registrated_time", "registrated_date", "first_order_time",
    "first_order_date", "last_order_time", "last_order_date", "transfer_time", "transfer_date", "first_dc_id",
    "last_dc_id", "store_lng", "store_lat", "operating_status", "dc_lng", "dc_lat", "deliver_bonus",
    "store_updated_time", "distance_km",
]


def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders with a rep, that were settled or are neither cancelled nor expired."""
    rep = F.col("serviceman_id")
    return orders.filter(rep.isNotNull() & (rep != 0)
                         & (F.col("settlement_time").isNotNull() | ~F.col("status").isin(VOID_STATUSES)))


def customer_dimension(stores: DataFrame, orders: DataFrame, branches: DataFrame, start: dt.datetime,
                       end: dt.datetime) -> DataFrame:
    """Dimension rows of customers whose current row changed in ``[start, end]``, over their whole history.

    ``stores`` and ``orders`` are current state. Orders are cut to the changed customers by a
    semi-join before the first/last aggregation.
    """
    changed = stores.filter(F.col("updated_at").between(ts_lit(start), ts_lit(end)))
    hist = valid_orders(orders).join(changed.select(F.col("id").alias("store_id")), "store_id", "left_semi")
    pick = F.struct(F.col("id"), F.col("serviceman_id").alias("rep"), F.col("created_at").alias("t"),
                    F.col("dc_id").alias("dc"))
    firsts = hist.groupBy("store_id").agg(F.min(pick).alias("f"), F.max(pick).alias("l"))
    low_tag = F.array_min("tags")
    dc = branches.select(F.col("id").alias("dc_id"), F.col("lng").cast("decimal(9,6)").alias("dc_lng"),
                                F.col("lat").cast("decimal(9,6)").alias("dc_lat"))
    base = (changed.withColumnRenamed("id", "store_id").join(firsts, "store_id", "left").join(dc, "dc_id", "left")
            .withColumn("store_lng", F.col("lng").cast("decimal(9,6)"))
            .withColumn("store_lat", F.col("lat").cast("decimal(9,6)")))
    return base.select(
        F.coalesce(low_tag["type_id"], F.lit(DEFAULT_TAG_TYPE[0])).cast("bigint").alias("tag_id"),
        F.when(low_tag.isNull(), F.lit(DEFAULT_TAG_TYPE[1])).otherwise(low_tag["type_name"]).alias("tag_name"),
        "store_id", F.col("name").alias("store_name"), F.col("registrant_id").alias("registratman_id"),
        F.col("f.rep").alias("first_serviceman_id"), F.col("l.rep").alias("last_serviceman_id"),
        F.col("old_serviceman_id").alias("previous_serviceman_id"), "serviceman_id",
        F.col("created_at").alias("registrated_time"), F.to_date("created_at").alias("registrated_date"),
        F.col("f.t").alias("first_order_time"), F.to_date(F.col("f.t")).alias("first_order_date"),
        F.col("l.t").alias("last_order_time"), F.to_date(F.col("l.t")).alias("last_order_date"),
        F.col("transfer_deal_at").alias("transfer_time"), F.to_date("transfer_deal_at").alias("transfer_date"),
        F.coalesce(F.col("f.dc"), F.col("dc_id")).alias("first_dc_id"),
        F.coalesce(F.col("l.dc"), F.col("dc_id")).alias("last_dc_id"),
        "store_lng", "store_lat", F.col("status").alias("operating_status"), "dc_lng", "dc_lat",
        F.col("deliver_bonus").cast("decimal(10,2)").alias("deliver_bonus"),
        F.col("updated_at").alias("store_updated_time"),
        great_circle_km("store_lat", "store_lng", "dc_lat", "dc_lng").alias("distance_km"),
    )
