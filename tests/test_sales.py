"""Sales reports against independent DuckDB SQL over the same extracts."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest

from salesmart.operators.sales import in_period, pricing_coverage
from salesmart.plans import sales
from salesmart.plans.common import current_stores, stores_created_in, visits_feed
from salesmart.sources.tables import Tables
from tests.oracle import assert_matches, duck

PLANS = Path(sales.__file__).parent
EXACT = ["signed_sales_ledger", "rep_scorecard", "daily_sales", "branch_daily_sales", "category_pivot_by_branch",
         "top_products_by_category", "product_return_rates", "rep_monthly_sales", "return_reason_summary",
         "pricing_coverage"]


def sql(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def test_rep_reach_is_close_to_exact(spark, sf01):
    got = {(r.serviceman_id, r.month): (r.ordering, r.visited)
           for r in sales.rep_reach_approx(spark, sf01).collect()}
    exact = duck(sf01).execute("""
        WITH o AS (SELECT * FROM shop_orders
                   QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
        s AS (SELECT serviceman_id, date_trunc('month', created_at)::DATE AS m, store_id AS a, NULL::BIGINT AS b FROM o
              UNION ALL SELECT visitor, date_trunc('month', visit_time)::DATE, NULL, target_id FROM visit_items
              WHERE visit_time IS NOT NULL)
        SELECT serviceman_id, m, count(DISTINCT a), count(DISTINCT b) FROM s GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    misses = 0
    for rep, month, a, b in exact:
        ga, gb = got[(rep, month)]
        for g, e in ((ga, a), (gb, b)):
            if e == 0:
                assert g == 0
            elif abs(g - e) > 0.05 * e:
                misses += 1
    assert misses <= 0.05 * 2 * len(exact)


def test_delivery_percentiles_rank_within_one_percent(spark, sf01):
    got = {(r.dc_id, r.distance): r for r in sales.delivery_time_percentiles(spark, sf01).collect()}
    con = duck(sf01)
    groups = con.execute("""
        SELECT dc_id, distance, list(epoch_us(delivery_end) - epoch_us(delivery_start) ORDER BY 1) FROM delivery_receipts
        WHERE delivery_end IS NOT NULL AND delivery_start IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(groups) == len(got)
    for dc, dist, micros in groups:
        minutes = sorted(m / 60e6 for m in micros)
        row = got[(dc, dist)]
        assert row.receipts == len(minutes)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = sum(1 for m in minutes if m < v - 1e-9)
            hi = sum(1 for m in minutes if m <= v + 1e-9)
            target = q * len(minutes)
            assert lo - 0.01 * len(minutes) - 1 <= target <= hi + 0.01 * len(minutes) + 1


def test_period_ledger_equals_full_ledger_cut_to_period(spark, odd, sf001, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from salesmart.operators.sales import in_period
    from salesmart.plans.common import ledger
    from salesmart.sources.tables import Tables, read_table
    from tests.oracle import rows_of_spark

    lo, hi = dt.datetime(2026, 6, 10), dt.datetime(2026, 6, 20)
    t = Tables(spark, odd)
    assert rows_of_spark(ledger(t, lo, hi)) == rows_of_spark(ledger(t).filter(in_period("settlement_time", lo, hi)))
    # Made-up change: a line of an order settled in the period moves, in a later version, to an order
    # settled outside it; the period ledger must follow the line's latest version.
    for name in ("shop_orders", "order_lines", "order_returns", "products"):
        read_table(spark, sf001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    orders = read_table(spark, sf001, "shop_orders")
    inside = orders.filter(in_period("settlement_time", lo, hi)).select("id").first().id
    outside = orders.filter(F.col("settlement_time") < F.lit(lo)).select("id").first().id
    line = read_table(spark, sf001, "order_lines").filter(F.col("parent_id") == inside).limit(1)
    moved = line.withColumn("parent_id", F.lit(outside)).withColumn("updated_at", F.lit(dt.datetime(2026, 9, 1)))
    moved.write.mode("append").parquet(str(tmp_path / "order_lines.parquet"))
    t2 = Tables(spark, str(tmp_path))
    got = rows_of_spark(ledger(t2, lo, hi))
    assert got == rows_of_spark(ledger(t2).filter(in_period("settlement_time", lo, hi)))
    assert line.first().id not in {r[1] for r in got if r[0] == "sale"}


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_period_feeds_equal_full_collapse_cut_to_the_period(spark, request, scale):
    t = Tables(spark, request.getfixturevalue(scale))
    lo, hi = dt.datetime(2026, 6, 16), dt.datetime(2026, 7, 2)
    full = visits_feed(t).filter(in_period("visit_time", lo, hi))
    cut = visits_feed(t, lo, hi).filter(in_period("visit_time", lo, hi))
    assert Counter(map(tuple, full.collect())) == Counter(map(tuple, cut.collect()))
    regs_full = current_stores(t, "serviceman_id", "created_at").filter(in_period("created_at", lo, hi))
    regs_cut = stores_created_in(t, lo, hi, "serviceman_id", "created_at").filter(in_period("created_at", lo, hi))
    cols = ["id", "serviceman_id", "created_at"]
    assert Counter(map(tuple, regs_full.select(cols).collect())) == Counter(map(tuple, regs_cut.select(cols).collect()))


def test_pricing_counts_each_product_once_and_only_on_active_lists(spark):
    lists = spark.createDataFrame([(1, 10, "START"), (2, 10, "START"), (3, 10, "start"), (4, 11, "STOP")],
                                  "id long, store_id long, status string")
    items = spark.createDataFrame([(1, 100), (1, 100), (2, 100), (2, 101), (3, 102), (4, 100)],
                                  "parent_id long, product_id long")
    sold = spark.createDataFrame([(10, 101), (10, 101), (10, 102), (11, 100)], "store_id long, product_id long")
    assert [tuple(r) for r in pricing_coverage(lists, items, sold).collect()] == [(10, 2, 1)]
