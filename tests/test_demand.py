"""The demand forecast against what was ordered afterwards, and against repeating the last two weeks."""

import datetime as dt

import pytest

from salesmart.operators import demand as ops
from salesmart.plans import demand
from tests.oracle import duck

UNITS = """
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
     l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT product_id, o.created_at::DATE AS day, sum(quantity * un)::DOUBLE FROM l JOIN o ON o.id = l.parent_id GROUP BY ALL
"""


@pytest.mark.parametrize("start", [dt.datetime(2026, 6, 17), dt.datetime(2026, 5, 20)])
def test_closer_to_later_orders_than_repeating_two_weeks(spark, sf01, start):
    found = demand.demand_forecast(spark, sf01, start).collect()
    units = {(p, day): n for p, day, n in duck(sf01).execute(UNITS).fetchall()}
    products = {p for p, day in units if day < start.date()}
    days = {start.date() + dt.timedelta(days=i) for i in range(14)}
    assert {(r.product_id, r.day) for r in found} == {(p, day) for p in products for day in days} and len(found) == 14 * len(products)
    assert all(r.quantity >= 0 for r in found)
    error = sum(abs(r.quantity - units.get((r.product_id, r.day), 0)) for r in found)
    repeated = sum(abs(units.get((r.product_id, r.day - dt.timedelta(days=14)), 0) - units.get((r.product_id, r.day), 0)) for r in found)
    assert error < repeated


def test_a_weekly_course_is_continued_and_later_orders_do_not_count(spark):
    start = dt.datetime(2026, 3, 2)
    # Product 1 sells 7 units every seventh day, product 2 sold long ago, product 3 only later.
    orders = [(i, start - dt.timedelta(days=7 * i)) for i in range(1, 11)] + [(50, start - dt.timedelta(days=300)), (60, start)]
    lines = [(i, 1, 3.5, 2.0) for i in range(1, 11)] + [(50, 2, 1.0, 1.0), (60, 3, 9.0, 1.0), (60, 1, 9.0, 1.0)]
    found = ops.demand_forecast(spark.createDataFrame(orders, "id long, created_at timestamp_ntz"),
                                spark.createDataFrame(lines, "parent_id long, product_id long, quantity double, un double"), start).collect()
    expected = {(p, i): 7.0 if p == 1 and i % 7 == 0 else 0.0 for p in (1, 2) for i in range(14)}
    assert {(r.product_id, (r.day - start.date()).days): round(r.quantity, 9) for r in found} == expected
