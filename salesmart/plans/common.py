"""Current-state views of the extracts shared by many jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.changefeed import latest_of, latest_per_key
from salesmart.operators.sales import in_period, signed_ledger
from salesmart.sources.tables import Tables

# Default run time of the nightly jobs and default reporting month.
RUN_TIME = dt.datetime(2026, 7, 1)
MONTH_START = dt.datetime(2026, 6, 1)
MONTH_END = dt.datetime(2026, 7, 1)


def current_orders(t: Tables, *columns: str) -> DataFrame:
    """Latest version of each order, carrying only ``columns`` (all when none are named)."""
    return latest_per_key(t.shop_orders, columns=columns or None)


def current_lines(t: Tables, *columns: str) -> DataFrame:
    """Latest version of each order line, carrying only ``columns`` (all when none are named)."""
    return latest_per_key(t.order_lines, columns=columns or None)


def current_stores(t: Tables, *columns: str) -> DataFrame:
    """Latest version of each customer, carrying only ``columns`` (all when none are named)."""
    return latest_per_key(t.stores, columns=columns or None)


LEDGER_ORDER_COLUMNS = ("store_id", "dc_id", "serviceman_id", "settlement_time")
LEDGER_LINE_COLUMNS = ("parent_id", "product_id", "real_unit_price", "unit_cost", "real_ud_quantity")


def ledger(t: Tables, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """The signed ledger; with ``start`` and ``end``, only its rows settled in ``[start, end)``.

    A period ledger collapses only the versions of ids that can matter: orders with some
    version settled in the period or returned in it, and lines with some version on such an
    order. The latest version of each candidate is exact, and the final period filter drops
    candidates whose latest version fell outside. Candidate id lists are joined as
    semi-joins, which adaptive execution broadcasts when they are small.
    """
    if start is None or end is None:
        return signed_ledger(current_orders(t, *LEDGER_ORDER_COLUMNS), current_lines(t, *LEDGER_LINE_COLUMNS),
                             t.order_returns, t.products)
    period = in_period("settlement_time", start, end)
    returns = t.order_returns.filter(period)
    orders = t.shop_orders
    wanted = (orders.filter(period).select("id")
              .unionByName(returns.select(F.col("order_id").alias("id"))).distinct())
    heads = latest_of(orders, wanted, columns=LEDGER_ORDER_COLUMNS)
    sold = heads.filter(period).select(F.col("id").alias("parent_id"))
    lines = t.order_lines
    line_ids = lines.select("id", "parent_id").join(sold, "parent_id", "left_semi")
    cur_lines = latest_of(lines, line_ids, columns=LEDGER_LINE_COLUMNS)
    return signed_ledger(heads, cur_lines, returns, t.products).filter(period)


def subsidiaries(t: Tables) -> DataFrame:
    """Subsidiary names, from the branch master (a bounded list)."""
    return t.branches.groupBy("sub_id").agg(F.min("sub_name").alias("sub_name"))


def visits_feed(t: Tables, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Visit records (one per id) and in-person follow-ups as one feed of (rep, customer, time).

    With ``start`` and ``end`` only visit ids with some version timed in ``[start, end)`` are
    collapsed, and only follow-ups in the period are kept; the caller's own period filter on
    the feed then makes the result exact, as for the period ledger.
    """
    cols = ["visitor", "target_id", "visit_time"]
    items = t.visit_items
    followups = t.followups
    if start is None or end is None:
        current = latest_per_key(items, columns=cols)
    else:
        current = latest_of(items, items.filter(in_period("visit_time", start, end)).select("id"), columns=cols)
        followups = followups.filter(in_period("link_time", start, end))
    visits = current.select(F.col("visitor").alias("serviceman_id"), F.col("target_id").alias("data_id"),
                            "visit_time")
    offline = followups.filter(F.col("link_type") == "OFFLINE").select(
        F.col("principal_id").alias("serviceman_id"), F.col("obj_id").alias("data_id"),
        F.col("link_time").alias("visit_time"))
    return visits.unionByName(offline)


def stores_created_in(t: Tables, start: dt.datetime, end: dt.datetime, *columns: str) -> DataFrame:
    """Latest version of each customer with some version created in ``[start, end)``.

    Only those ids are collapsed; filter the result by the period again for an exact answer.
    """
    stores = t.stores
    wanted = stores.filter(in_period("created_at", start, end)).select("id")
    return latest_of(stores, wanted, columns=columns or None)
