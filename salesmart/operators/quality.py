"""Data-quality operators: repeat counts, current-state views, intake rules and JSON extraction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import ZERO_DATETIME, parse_datetime_text, repair_zero_datetime, trim_blank, whole_json
from salesmart.operators.changefeed import earliest_value, latest_per_key, version_counts

# Order statuses the order system can emit, exact case.
ORDER_STATUSES = ["CREATED", "CONFIRMED", "DELIVERED", "RECEIVED", "DONE", "CANCELED", "EXPIRED"]

# Statuses that imply the order was settled.
SETTLED_STATUSES = ["DONE", "RECEIVED"]


def repeat_profile(df: DataFrame, name: str, key: str | None = None) -> DataFrame:
    """One row: rows, distinct keys, exact repeats and superseded versions of a change-feed table.

    Whole rows are grouped once; every figure is then read off that grouping, so the table
    is shuffled a single time.
    """
    key = key or df.columns[0]
    whole = df.groupBy(*df.columns).agg(F.count("*").alias("__n"))
    return whole.agg(F.sum("__n").alias("rows"), F.count_distinct(key).alias("ids"),
                     F.count("*").alias("distinct_rows")).select(
        F.lit(name).alias("table"), F.col("rows").cast("bigint"), "ids",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("ids")).alias("superseded"))


def duplicate_row_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [repeat_profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_current_state(stores: DataFrame) -> DataFrame:
    """One current row per customer with its version count and a cleaned name."""
    cur = latest_per_key(stores, extra_aggs=[version_counts()], columns=["name", "dc_id", "serviceman_id", "status"])
    return cur.select("id", "name", trim_blank("name").alias("name_clean"), "dc_id", "serviceman_id", "status",
                      "updated_at", "versions")


def order_current_state(orders: DataFrame) -> DataFrame:
    """One current row per order, with its version count and its first status."""
    cur = latest_per_key(orders, extra_aggs=[version_counts(), earliest_value("status").alias("first_status")],
                         columns=["store_id", "serviceman_id", "status", "settlement_time", "receive_time"])
    return cur.select("id", "store_id", "serviceman_id", "status", "first_status", "settlement_time",
                      repair_zero_datetime("receive_time").alias("receive_time"), "updated_at", "versions")


def intake_reason(known_store: Column) -> Column:
    """The first intake rule an order header breaks, or NULL when it passes."""
    rt = F.col("receive_time")
    bad_rt = rt.isNotNull() & (rt != F.lit(ZERO_DATETIME)) & parse_datetime_text(rt).isNull()
    rep = F.col("serviceman_id")
    return (F.when(~known_store, F.lit("unknown_store"))
            .when(~F.col("status").isin(ORDER_STATUSES) | F.col("status").isNull(), F.lit("bad_status"))
            .when(F.col("status").isin(SETTLED_STATUSES) & F.col("settlement_time").isNull(),
                  F.lit("settled_without_time"))
            .when(bad_rt, F.lit("bad_receive_time"))
            .when(rep.isNull() | (rep == 0), F.lit("no_rep")))


def validate_orders(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Order header versions (identical repeats once) with ``reason``: the first broken rule, NULL if none."""
    versions = orders.dropDuplicates(["id", "updated_at"])
    # Orders meet only the short list of ids that no store has, not all stores, so a store
    # with very many orders stays spread over the tasks.
    unknown = (orders.select("store_id").distinct()
               .join(stores.select(F.col("id").alias("store_id")), "store_id", "left_anti")
               .withColumn("__unknown", F.lit(True)))
    known = F.col("store_id").isNotNull() & F.col("__unknown").isNull()
    return versions.join(unknown, "store_id", "left").withColumn("reason", intake_reason(known)).drop("__unknown")


LOCATION_MEMBERS = ("serviceman_lng", "serviceman_lat")


def parse_location(c: str = "location_detail") -> tuple[Column, Column, Column]:
    """Courier longitude, latitude (decimal(9,6)) and whether the JSON text is well formed."""
    parsed, well_formed = whole_json(c, ", ".join(f"{m}: string" for m in LOCATION_MEMBERS))
    lng = parsed[LOCATION_MEMBERS[0]].try_cast("decimal(9,6)")
    lat = parsed[LOCATION_MEMBERS[1]].try_cast("decimal(9,6)")
    return (F.when(well_formed, lng), F.when(well_formed, lat), well_formed)


def delivery_locations(receipts: DataFrame) -> DataFrame:
    """Receipt coordinates; ``valid`` is false unless both members are readable numbers."""
    lng, lat, ok = parse_location()
    parsed = receipts.select("id", "location_detail", lng.alias("lng"), lat.alias("lat"), ok.alias("ok"))
    valid = F.col("ok") & F.col("lng").isNotNull() & F.col("lat").isNotNull()
    return parsed.select("id", F.when(valid, F.col("lng")).alias("lng"), F.when(valid, F.col("lat")).alias("lat"),
                         F.coalesce(valid, F.lit(False)).alias("valid"), "location_detail")
