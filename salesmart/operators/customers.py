"""Customer lifecycle, ownership and loyalty operators.

All of them reduce big inputs (orders, daily sales) to one row per customer with a single
partially aggregated ``groupBy`` before any join, so the one very large customer costs one
combined row per map task, never a hot join key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import days_between, month_start, percent_label, ts_lit, zero_to_null
from salesmart.operators.sales import MONEY, category_pivot, is_active

# Role ids that make a rep's primary role, in order of precedence.
PRIMARY_ROLE_ORDER = (37, 79)

# Monthly spend an active customer must reach to be sticky, by subsidiary id.
STICKY_SPEND = {1: 5000, 2: 4000, 3: 3000}
STICKY_DAYS = 8
STICKY_CATEGORIES = 5


def primary_role(roles: str | Column, order=PRIMARY_ROLE_ORDER) -> Column:
    """37 if held, else 79, else the largest role id; NULL for an empty or NULL list."""
    r = F.col(roles) if isinstance(roles, str) else roles
    out = None
    for role in order:
        test = F.array_contains(r, F.lit(role))
        out = F.when(test, F.lit(role).cast("bigint")) if out is None else out.when(test, F.lit(role).cast("bigint"))
    return out.otherwise(F.array_max(r))


def joined_distinct(arr: Column) -> Column:
    """Distinct non-NULL values sorted ascending, joined by commas; NULL when there are none."""
    vals = F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))
    return F.when(F.size(vals) > 0, F.array_join(vals.cast("array<string>"), ","))


def employee_roles(employees: DataFrame) -> DataFrame:
    return employees.select("id", primary_role("role_ids").alias("primary_role"),
                            joined_distinct(F.col("role_ids")).alias("roles"))


def customer_order_events(orders: DataFrame, p0: dt.datetime, p1: dt.datetime) -> DataFrame:
    """Per customer: first-ever settled order, last before the period, first and last within it.

    ``orders`` is current state. Orders are ordered by (settlement_time, id); one aggregation
    computes all four picks with min/max over structs.
    """
    settled = orders.filter(F.col("settlement_time").isNotNull() & (F.col("settlement_time") < ts_lit(p1)))
    ts = F.col("settlement_time")
    before = ts < ts_lit(p0)
    inside = ts >= ts_lit(p0)
    pick = F.struct(ts.alias("t"), F.col("id"), F.col("serviceman_id").alias("rep"), F.col("dc_id").alias("dc"))
    ev = settled.groupBy("store_id").agg(
        F.min(ts).alias("first_order_time"),
        F.max(F.when(before, pick)).alias("b"),
        F.min(F.when(inside, pick)).alias("f"),
        F.max(F.when(inside, pick)).alias("l"),
    )
    return ev.select(
        "store_id", "first_order_time",
        F.col("b.t").alias("month_before_order_time"), F.col("b.rep").alias("month_before_serviceman_id"),
        F.col("f.t").alias("month_first_order_time"), F.col("f.rep").alias("month_first_serviceman_id"),
        F.col("f.dc").alias("month_first_dc_id"),
        F.col("l.t").alias("month_last_order_time"), F.col("l.rep").alias("month_last_serviceman_id"),
        F.col("l.dc").alias("month_last_dc_id"),
        days_between(F.col("f.t"), F.col("b.t")).cast("int").alias("interval_days"),
    )


def lifecycle_label(period_end_day: dt.date) -> Column:
    """First matching label of new, won back and lapsed customers; NULL when none applies."""
    prev, first = F.col("month_before_order_time"), F.col("month_first_order_time")
    gap = F.col("interval_days")
    idle = F.datediff(F.lit(period_end_day), F.to_date(prev))
    reps_differ = F.col("month_before_serviceman_id") != F.col("month_first_serviceman_id")
    return (F.when(prev.isNull() & first.isNotNull(), F.lit("first_order"))
            .when(gap.between(30, 89) & reps_differ, F.lit("won_back_30_other_rep"))
            .when(gap >= 90, F.lit("won_back_90"))
            .when(first.isNull() & idle.between(30, 89), F.lit("lapsed_30"))
            .when(first.isNull() & (idle >= 90), F.lit("lapsed_90")))


def customer_lifecycle(events: DataFrame, employees: DataFrame, period_end_day: dt.date) -> DataFrame:
    """Label each customer for the period, with the primary role of its first and last rep."""
    idle = F.datediff(F.lit(period_end_day), F.to_date("month_before_order_time"))

    def rep(order: str) -> Column:
        """Rep of the month's order, known or not; without one, of the order before the month."""
        return F.when(F.col(f"{order}_order_time").isNotNull(), F.col(f"{order}_serviceman_id")).otherwise(
            F.col("month_before_serviceman_id"))

    labelled = events.select(
        "store_id", lifecycle_label(period_end_day).alias("label"),
        idle.alias("idle"),
        rep("month_first").alias("first_serviceman_id"), rep("month_last").alias("last_serviceman_id"),
    ).filter(F.col("label").isNotNull())
    roles = employee_roles(employees).select("id", "primary_role")
    first = roles.select(F.col("id").alias("first_serviceman_id"), F.col("primary_role").alias("first_role"))
    last = roles.select(F.col("id").alias("last_serviceman_id"), F.col("primary_role").alias("last_role"))
    lapsed = F.col("label").startswith("lapsed")
    return (labelled.join(first, "first_serviceman_id", "left").join(last, "last_serviceman_id", "left")
            .select("store_id", "label", F.when(lapsed, F.col("idle")).cast("int").alias("lapsed_days"),
                    "first_serviceman_id", "first_role", "last_serviceman_id", "last_role"))


def monthly_visits(feed: DataFrame) -> DataFrame:
    """Visits per rep, customer and month from a feed of (serviceman_id, data_id, visit_time)."""
    return (feed.filter(F.col("visit_time").isNotNull())
            .groupBy("serviceman_id", "data_id", month_start("visit_time").alias("visit_month"))
            .agg(F.count("*").alias("visit_num")))


def in_scope(stores: DataFrame) -> DataFrame:
    """Customers that are activated, in the active flow, enabled and not closed."""
    return stores.filter((F.col("status") == "ACTIVATION") & (F.col("flow_type") == "ACTIVE")
                         & (F.col("enable") == 1) & (F.col("business_type") != "CLOSE"))


def customer_base(stores: DataFrame, employees: DataFrame, branches: DataFrame, role: int = 3) -> DataFrame:
    """Active customers owned by an enabled rep, with org path, the rep's roles and the customer's tags."""
    reps = employees.filter((F.col("status") == "enabled") & F.array_contains("role_ids", role)).select(
        F.col("id").alias("serviceman_id"), F.col("name").alias("serviceman_name"),
        joined_distinct(F.col("role_ids")).alias("roles"))
    org = branches.select(F.col("id").alias("dc_id"), F.col("sub_name").alias("subsidiary"),
                                 F.col("regional_name").alias("region"), F.col("name").alias("branch"))
    return (in_scope(stores).join(reps, "serviceman_id").join(org, "dc_id", "left")
            .select("subsidiary", "region", "branch", "serviceman_id", "serviceman_name", "roles",
                    F.col("id").alias("store_id"), F.col("name").alias("store_name"), "level",
                    joined_distinct(F.transform("tags", lambda t: t["type_name"])).alias("tag_types"),
                    joined_distinct(F.transform("tags", lambda t: t["tag_name"])).alias("tags")))


# Words in a role's name that make its holders accountable for their customers: key-account
# roles for any customer, branch leaders only for customers of their own branch.
KEY_ACCOUNT_ROLES = ("KA经理-自营", "KA专员-自营")
BRANCH_ROLES = ("营业部经理", "营业部主管")


def accountable_owners(employees: DataFrame, roles: DataFrame) -> DataFrame:
    """Employees with an accountable role: id, branch, names of all their roles, and where they are accountable."""
    def named(words: tuple[str, ...]) -> Column:
        return F.bool_or(reduce(or_, [F.col("role_name").contains(w) for w in words]))

    held = (employees.select(F.col("id").alias("serviceman_id"), F.col("dc_id").alias("owner_dc_id"),
                             F.explode("role_ids").alias("role_id"))
            .join(roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name")), "role_id"))
    return held.groupBy("serviceman_id", "owner_dc_id").agg(
        joined_distinct(F.collect_set("role_name")).alias("role_names"), named(KEY_ACCOUNT_ROLES).alias("anywhere"),
        named(BRANCH_ROLES).alias("at_home")).filter(F.col("anywhere") | F.col("at_home"))


def with_accountable_owner(stores: DataFrame, owners: DataFrame) -> DataFrame:
    """Customers whose rep is accountable for them; the stores' columns are kept."""
    own = F.col("anywhere") | (F.col("at_home") & (F.col("owner_dc_id") == F.col("dc_id")))
    return stores.join(owners, "serviceman_id").filter(own).select(*stores.columns)


def owner_portfolio(base: DataFrame, owners: DataFrame, lifecycle: DataFrame, priced: DataFrame, booked: DataFrame,
                    visits: DataFrame) -> DataFrame:
    """Per owner: customers held, won, lapsed and priced, with their sales, profit and visits by the owner.

    ``base`` has one row per customer; the other inputs have at most one row per customer
    (``visits``: per rep and customer).
    """
    label = F.col("label")
    won = label.isin("first_order", "won_back_30_other_rep", "won_back_90")
    per = (base.select("store_id", "serviceman_id", "serviceman_name")
           .join(lifecycle.select("store_id", "label"), "store_id", "left")
           .join(priced.select("store_id", F.lit(True).alias("has_prices")), "store_id", "left")
           .join(booked.select("store_id", "sales", "profit"), "store_id", "left")
           .join(visits.select(F.col("data_id").alias("store_id"), "serviceman_id", "visit_num"),
                 ["store_id", "serviceman_id"], "left"))
    totals = per.groupBy("serviceman_id", "serviceman_name").agg(
        F.count("*").alias("customers"), F.count_if(won).alias("won"),
        F.count_if(label.isin("lapsed_30", "lapsed_90")).alias("lapsed"), F.count("has_prices").alias("priced"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("sales", "profit")],
        F.coalesce(F.sum("visit_num"), F.lit(0)).alias("visits"))
    return totals.join(owners.select("serviceman_id", "role_names"), "serviceman_id").select(
        "serviceman_id", "serviceman_name", "role_names", "customers", "won", "lapsed", "priced", "sales", "profit",
        "visits")


def transfer_type(daily: DataFrame) -> DataFrame:
    """Customers whose active sales moved between branches or reps within the period."""
    active = daily.filter(is_active())
    per = active.groupBy("store_id").agg(
        F.count("dc_id").alias("active_dc_count"),
        F.count_distinct("dc_id").alias("dcs"),
        F.count_distinct("serviceman_id").alias("reps"))
    dcs, reps = F.col("dcs"), F.col("reps")
    kind = (F.when((dcs == 2) & (reps == 2), F.lit("branch"))
            .when((dcs >= 2) & (reps >= 3), F.lit("branch_many_reps"))
            .when((dcs == 1) & (reps >= 2), F.lit("rep")))
    return per.select("store_id", "active_dc_count", "dcs", "reps", kind.alias("transfer"))


def loyalty(daily: DataFrame) -> DataFrame:
    """Per customer with any row: active days, active categories, active products and total sales."""
    act = is_active()
    return daily.groupBy("store_id").agg(
        F.count_distinct(F.when(act, F.col("settlement_day"))).alias("active_days"),
        F.count_distinct(F.when(act, F.col("first_cate_id"))).alias("categories"),
        F.count_distinct(F.when(act, F.col("product_id"))).alias("products"),
        F.sum("sales_value").cast(MONEY).alias("sales"))


def sticky_flag(thresholds: Mapping[int, float] = STICKY_SPEND, days: int = STICKY_DAYS,
                categories: int = STICKY_CATEGORIES) -> Column:
    """True when a customer meets its subsidiary's thresholds; NULL otherwise or without a threshold."""
    limit = None
    for sub, spend in thresholds.items():
        limit = (F.when(F.col("sub_id") == sub, F.lit(spend)) if limit is None
                 else limit.when(F.col("sub_id") == sub, F.lit(spend)))
    ok = (F.col("active_days") >= days) & (F.col("categories") >= categories) & (F.col("sales") >= limit)
    return F.when(ok, F.lit(True))


def sticky_customers(daily: DataFrame, stores: DataFrame, branches: DataFrame,
                     thresholds: Mapping[int, float] = STICKY_SPEND) -> DataFrame:
    """Loyal customers by active days, categories and spend against their subsidiary's threshold."""
    subs = branches.select(F.col("id").alias("dc_id"), "sub_id")
    home = stores.select(F.col("id").alias("store_id"), "dc_id").join(subs, "dc_id", "left").drop("dc_id")
    per = loyalty(daily).join(home, "store_id", "left")
    return per.select("store_id", "sub_id", "active_days", "categories", "sales",
                      sticky_flag(thresholds).alias("sticky"))


def owner_attributed_sales(base: DataFrame, daily: DataFrame) -> DataFrame:
    """Sales and profit booked by each in-scope customer's current rep, with the margin as text."""
    booked = daily.groupBy("store_id", "serviceman_id").agg(F.sum("sales_value").alias("s"),
                                                            F.sum("profit").alias("p"))
    joined = base.select("store_id", "serviceman_id").join(booked, ["store_id", "serviceman_id"], "left")
    sales, profit = zero_to_null("s").cast(MONEY), zero_to_null("p").cast(MONEY)
    return joined.select("store_id", "serviceman_id", sales.alias("sales"), profit.alias("profit"),
                         percent_label(profit, sales).alias("margin"))


def customer_category_pivot(daily: DataFrame) -> DataFrame:
    return category_pivot(daily, ["store_id"])
