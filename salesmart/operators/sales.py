"""Sales ledger and the reports built on it.

The signed ledger is the single base of every sales figure: one positive row per order
line of a settled order and one negative row per counted return, each carrying the
order's store, branch and rep. Reports aggregate it; dimension lookups (products,
branches) are bounded master lists, broadcast once their size is checked, so the hot
product or store never becomes a hot shuffle key in a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import month_start, trim_spaces, ts_lit, zero_to_null

MONEY = "decimal(18,2)"
# Amounts before they are rounded to cents.
EXACT = "decimal(28,8)"

# Return statuses that do not count as a settled return.
UNCOUNTED_RETURN_STATUSES = ["retDc", "dcRet", "created", "confirmed", "audited", "rejected"]

# Number of top product categories in the product master.
CATEGORY_COUNT = 9

LEDGER_COLUMNS = ["kind", "source_id", "order_id", "store_id", "dc_id", "serviceman_id", "product_id",
                  "first_cate_id", "settlement_time", "value", "profit"]


def signed_ledger(orders: DataFrame, lines: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines and counted returns as one signed ledger.

    ``orders`` and ``lines`` are current state (one row per id). Besides the ledger columns
    the frame carries ``quantity`` (units delivered or returned), ``note`` (return reason) and
    the amounts before rounding to cents, for the reports that need them.
    """
    heads = orders.select(F.col("id").alias("order_id"), "store_id", "dc_id", "serviceman_id", "settlement_time")
    qty = F.coalesce(F.col("real_ud_quantity"), F.lit(0))
    sales = (
        lines.select(F.col("id").alias("source_id"), F.col("parent_id").alias("order_id"), "product_id",
                     "real_unit_price", "unit_cost", "real_ud_quantity")
        .join(heads.filter(F.col("settlement_time").isNotNull()), "order_id")
        .select(F.lit("sale").alias("kind"), "source_id", "order_id", "store_id", "dc_id", "serviceman_id",
                "product_id", "settlement_time",
                (F.col("real_unit_price") * qty).cast(EXACT).alias("exact_value"),
                ((F.col("real_unit_price") - F.col("unit_cost")) * qty).cast(EXACT).alias("exact_profit"),
                qty.cast("decimal(18,4)").alias("quantity"), F.lit(None).cast("string").alias("note"))
    )
    counted = returns.filter(F.col("settlement_time").isNotNull() & ~F.col("status").isin(UNCOUNTED_RETURN_STATUSES))
    refunds = (
        counted.select(F.col("id").alias("source_id"), "order_id", "product_id", "settlement_time",
                       (-(F.col("money") - F.col("deposit") * F.col("deposit_quantity"))).cast(EXACT)
                       .alias("exact_value"),
                       (-(F.col("ud_quantity") * (F.col("unit_price") - F.col("unit_cost")))).cast(EXACT)
                       .alias("exact_profit"),
                       F.col("ud_quantity").cast("decimal(18,4)").alias("quantity"), "note")
        .join(heads.drop("settlement_time"), "order_id", "left")
        .select(F.lit("return").alias("kind"), "source_id", "order_id", "store_id", "dc_id", "serviceman_id",
                "product_id", "settlement_time", "exact_value", "exact_profit", "quantity", "note")
    )
    cats = products.select(F.col("id").alias("product_id"), "first_cate_id")
    return (sales.unionByName(refunds).join(cats, "product_id", "left")
            .withColumn("value", F.col("exact_value").cast(MONEY))
            .withColumn("profit", F.col("exact_profit").cast(MONEY))
            .select(*LEDGER_COLUMNS, "quantity", "note", "exact_value", "exact_profit"))


def in_period(c: str | Column, start: dt.datetime, end: dt.datetime) -> Column:
    """Half-open period test ``start <= c < end``."""
    col = F.col(c) if isinstance(c, str) else c
    return (col >= ts_lit(start)) & (col < ts_lit(end))


def daily_sales(ledger: DataFrame) -> DataFrame:
    """Sales, returns (as positive amounts) and signed profit per day, customer, product, branch and rep."""
    is_sale = F.col("kind") == "sale"
    return (
        ledger.groupBy(F.to_date("settlement_time").alias("settlement_day"), "store_id", "product_id", "dc_id",
                       "serviceman_id")
        .agg(F.max("first_cate_id").alias("first_cate_id"),
             F.sum(F.when(is_sale, F.col("value")).otherwise(F.lit(0))).cast(MONEY).alias("sales_value"),
             F.sum(F.when(~is_sale, -F.col("value")).otherwise(F.lit(0))).cast(MONEY).alias("return_value"),
             F.sum("profit").cast(MONEY).alias("profit"))
    )


def is_active() -> Column:
    """A daily-sales row is active when its sales exceed its returns."""
    return (F.col("sales_value") - F.col("return_value")) > 0


def branch_daily_sales(ledger: DataFrame, branches: DataFrame) -> DataFrame:
    """Net value and profit per branch and settlement day, with distinct orders and customers sold to."""
    is_sale = F.col("kind") == "sale"
    per_day = (
        ledger.groupBy("dc_id", F.to_date("settlement_time").alias("day"))
        .agg(F.sum("value").cast(MONEY).alias("value"), F.sum("profit").cast(MONEY).alias("profit"),
             F.count_distinct(F.when(is_sale, F.col("order_id"))).alias("orders"),
             F.count_distinct(F.when(is_sale, F.col("store_id"))).alias("customers"))
    )
    names = branches.select(F.col("id").alias("dc_id"), F.col("name").alias("branch"))
    return per_day.join(names, "dc_id", "left").select("dc_id", "branch", "day", "value", "profit", "orders",
                                                       "customers")


def category_pivot(daily: DataFrame, keys: list[str], categories: int = CATEGORY_COUNT) -> DataFrame:
    """Per ``keys``: distinct active (customer, day) pairs and sales for each category, as columns.

    Rows are first reduced to one per (keys, category, customer, day), so each pair is
    counted once without a distinct-count expansion; zero counts and sums become NULL.
    """
    pairs = (
        daily.groupBy(*keys, "first_cate_id", "store_id", "settlement_day")
        .agg(F.max(is_active()).alias("active"), F.sum("sales_value").alias("sales"))
    )
    aggs = []
    for k in range(1, categories + 1):
        aggs.append(F.count_if((F.col("first_cate_id") == k) & F.col("active")).alias(f"orders_{k}"))
    for k in range(1, categories + 1):
        aggs.append(F.sum(F.when(F.col("first_cate_id") == k, F.col("sales"))).cast(MONEY).alias(f"sales_{k}"))
    wide = pairs.groupBy(*keys).agg(*aggs)
    return wide.select(*keys, *[zero_to_null(c).alias(c) for c in wide.columns if c not in keys])


def category_pivot_by_branch(daily: DataFrame) -> DataFrame:
    monthly = daily.withColumn("month", month_start("settlement_day"))
    return category_pivot(monthly, ["dc_id", "month"])


def top_products_by_category(ledger: DataFrame, products: DataFrame, start: dt.datetime, end: dt.datetime,
                             top: int = 20) -> DataFrame:
    """The ``top`` products by sales value in each category over ``[start, end)``; ties by product id."""
    per_product = (
        ledger.filter((F.col("kind") == "sale") & in_period("settlement_time", start, end))
        .groupBy("first_cate_id", "product_id")
        .agg(F.sum("value").cast(MONEY).alias("value"), F.sum("quantity").cast("decimal(18,4)").alias("quantity"))
    )
    w = Window.partitionBy("first_cate_id").orderBy(F.col("value").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    names = products.select(F.col("id").alias("product_id"), "name")
    return ranked.join(names, "product_id", "left").select("first_cate_id", F.col("rank").cast("int"),
                                                           "product_id", "name", "value", "quantity")


def _top_reason(ledger: DataFrame) -> DataFrame:
    """Per product, the most frequent trimmed non-empty return note; ties go to the smallest text."""
    counts = (
        ledger.filter(F.col("kind") == "return").select("product_id", trim_spaces("note").alias("reason"))
        .filter(F.col("reason").isNotNull() & (F.col("reason") != ""))
        .groupBy("product_id", "reason").count()
    )
    # Highest count first, then the smallest text: min over (-count, reason).
    return counts.groupBy("product_id").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("reason"))).getField("reason").alias("top_reason"))


def product_return_rates(ledger: DataFrame) -> DataFrame:
    """Returned share of each sold product's sales value, with its most frequent return reason."""
    is_sale = F.col("kind") == "sale"
    totals = (
        ledger.groupBy("product_id")
        .agg(F.sum(F.when(is_sale, F.col("value"))).cast(MONEY).alias("sales"),
             F.sum(F.when(~is_sale, -F.col("value")).otherwise(F.lit(0))).cast(MONEY).alias("returns"),
             F.count_if(is_sale).alias("sale_rows"))
        .filter(F.col("sale_rows") > 0)
    )
    rate = F.when(F.col("sales") > 0, (F.col("returns") / F.col("sales")).cast("decimal(10,4)"))
    return (totals.join(_top_reason(ledger), "product_id", "left")
            .select("product_id", "sales", "returns", rate.alias("rate"), "top_reason"))


def period_sums(df: DataFrame, keys: list[str], ts: str, periods: Mapping[str, tuple[dt.datetime, dt.datetime]],
                measures: Mapping[str, str]) -> DataFrame:
    """Sum each measure over each named half-open period in one pass."""
    aggs = [F.sum(F.when(in_period(ts, lo, hi), F.col(m)).otherwise(F.lit(0))).cast(MONEY).alias(f"{p}_{name}")
            for p, (lo, hi) in periods.items() for name, m in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def period_counts(df: DataFrame, keys: list[str], ts: str, periods: Mapping[str, tuple[dt.datetime, dt.datetime]],
                  suffix: str) -> DataFrame:
    """Count rows in each named half-open period in one pass."""
    return df.groupBy(*keys).agg(*[F.count_if(in_period(ts, lo, hi)).alias(f"{p}_{suffix}")
                                   for p, (lo, hi) in periods.items()])


def scorecard_periods(t: dt.datetime) -> dict[str, tuple[dt.datetime, dt.datetime]]:
    """Last week [T-15, T-7), this week [T-7, T+1) and yesterday [T-1, T); each week spans eight days."""
    d = dt.timedelta
    return {"last_week": (t - d(days=15), t - d(days=7)), "this_week": (t - d(days=7), t + d(days=1)),
            "yesterday": (t - d(days=1), t)}


def rep_scorecard(ledger: DataFrame, visits: DataFrame, registrations: DataFrame, roster: DataFrame,
                  t: dt.datetime) -> DataFrame:
    """Weekly comparison per rep of the roster; reps without activity show zeros.

    ``visits`` has (serviceman_id, visit_time); ``registrations`` (serviceman_id, created_at);
    ``roster`` (subsidiary, serviceman_id, serviceman_name). Each source is filtered to the scan
    range, reduced to one row per rep, and only then joined to the roster.
    """
    periods = scorecard_periods(t)
    lo, hi = periods["last_week"][0], periods["this_week"][1]
    money = period_sums(ledger.filter(in_period("settlement_time", lo, hi)), ["serviceman_id"], "settlement_time",
                        periods, {"value": "exact_value", "profit": "exact_profit"})
    seen = period_counts(visits.filter(in_period("visit_time", lo, hi)), ["serviceman_id"], "visit_time", periods,
                         "visits")
    signed = period_counts(registrations.filter(in_period("created_at", lo, hi)), ["serviceman_id"], "created_at",
                           periods, "registrations")
    card = roster.join(money, "serviceman_id", "left").join(seen, "serviceman_id", "left") \
        .join(signed, "serviceman_id", "left")
    zero_m = F.lit(0).cast(MONEY)

    def m(c: str) -> Column:
        return F.coalesce(F.col(c), zero_m).cast(MONEY)

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return card.select(
        "subsidiary", "serviceman_id", "serviceman_name",
        m("last_week_value").alias("last_week_value"), m("this_week_value").alias("this_week_value"),
        (m("this_week_value") - m("last_week_value")).cast(MONEY).alias("value_diff"),
        m("last_week_profit").alias("last_week_profit"), m("this_week_profit").alias("this_week_profit"),
        (m("this_week_profit") - m("last_week_profit")).cast(MONEY).alias("profit_diff"),
        m("yesterday_value").alias("yesterday_value"),
        n("last_week_visits").alias("last_week_visits"), n("this_week_visits").alias("this_week_visits"),
        n("yesterday_visits").alias("yesterday_visits"),
        n("last_week_registrations").alias("last_week_registrations"),
        n("this_week_registrations").alias("this_week_registrations"),
        n("yesterday_registrations").alias("yesterday_registrations"),
    )


def rep_reach(orders: DataFrame, visits: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct customers ordered from and visited per rep and month (HyperLogLog++).

    Both feeds are stacked and counted in one aggregation, so NULL reps group together and no
    outer join is needed.
    """
    stacked = (
        orders.select("serviceman_id", month_start("created_at").alias("month"),
                      F.col("store_id").alias("ordered"), F.lit(None).cast("bigint").alias("visited"))
        .unionByName(visits.filter(F.col("visit_time").isNotNull())
                     .select(F.col("visitor").alias("serviceman_id"), month_start("visit_time").alias("month"),
                             F.lit(None).cast("bigint").alias("ordered"), F.col("target_id").alias("visited")))
    )
    return stacked.groupBy("serviceman_id", "month").agg(
        F.approx_count_distinct("ordered", rsd).alias("ordering"),
        F.approx_count_distinct("visited", rsd).alias("visited"))


def delivery_time_percentiles(receipts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per branch and distance band."""
    micros = F.unix_micros(F.col("delivery_end").cast("timestamp")) - \
        F.unix_micros(F.col("delivery_start").cast("timestamp"))
    timed = receipts.filter(F.col("delivery_end").isNotNull() & F.col("delivery_start").isNotNull()) \
        .select("dc_id", "distance", (micros / F.lit(60_000_000.0)).alias("minutes"))
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (timed.groupBy("dc_id", "distance").agg(F.count("*").alias("receipts"), q.alias("q"))
            .select("dc_id", "distance", "receipts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def pricing_coverage(price_lists: DataFrame, items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per customer, the products on its active price lists and how many of them the ledger shows sold or returned."""
    active = price_lists.filter(F.col("status") == "START").select(F.col("id").alias("parent_id"), "store_id").distinct()
    priced = items.select("parent_id", "product_id").join(active, "parent_id").select("store_id", "product_id").distinct()
    sold = ledger.select("store_id", "product_id").distinct().withColumn("sold", F.lit(1))
    return priced.join(sold, ["store_id", "product_id"], "left").groupBy("store_id").agg(
        F.count("product_id").alias("priced_products"), F.count("sold").alias("sold_products"))


def rep_monthly_sales(ledger: DataFrame) -> DataFrame:
    """Per rep and settlement month: sales, returns, net value, profit, and orders and customers sold to."""
    is_sale = F.col("kind") == "sale"
    return ledger.groupBy("serviceman_id", month_start("settlement_time").alias("month")).agg(
        F.sum(F.when(is_sale, F.col("value")).otherwise(F.lit(0))).cast(MONEY).alias("sales_value"),
        F.sum(F.when(~is_sale, -F.col("value")).otherwise(F.lit(0))).cast(MONEY).alias("return_value"),
        F.sum("value").cast(MONEY).alias("net_value"),
        F.sum("profit").cast(MONEY).alias("profit"),
        F.count_distinct(F.when(is_sale, F.col("order_id"))).alias("orders"),
        F.count_distinct(F.when(is_sale, F.col("store_id"))).alias("customers"))


def return_reason_summary(ledger: DataFrame) -> DataFrame:
    """Per settlement month and trimmed return reason (NULL when empty): returns, value returned, products."""
    reason = trim_spaces("note")
    returns = ledger.filter(F.col("kind") == "return").select(
        month_start("settlement_time").alias("month"), F.when(reason != "", reason).alias("reason"), "value",
        "product_id")
    return returns.groupBy("month", "reason").agg(
        F.count("*").alias("returns"), F.sum(-F.col("value")).cast(MONEY).alias("value"),
        F.count_distinct("product_id").alias("products"))
