"""Property tests: keyed merges, monotone projection, and results independent of partitioning."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from salesmart.operators.merge import merge_by_key
from salesmart.plans import sales
from tests.oracle import rows_of_spark

KEY = st.one_of(st.none(), st.integers(0, 3))
ROWS = st.lists(st.tuples(KEY, KEY, st.integers(0, 9)), max_size=12)


@settings(max_examples=15, deadline=None)
@given(target=ROWS, batch=ROWS)
def test_merge_keeps_batch_and_unmatched_target(spark, target, batch):
    schema = "a bigint, b bigint, v bigint"
    t, b = spark.createDataFrame(target, schema), spark.createDataFrame(batch, schema)
    got = sorted((r.a is None, r.a, r.b is None, r.b, r.v, r.is_new) for r in merge_by_key(t, b, ["a", "b"]).collect())
    keys_b = {(x, y) for x, y, _ in batch}
    keys_t = {(x, y) for x, y, _ in target}
    want = [(x, y, v, False) for x, y, v in target if (x, y) not in keys_b] + \
           [(x, y, v, (x, y) not in keys_t) for x, y, v in batch]
    assert got == sorted((x is None, x, y is None, y, v, n) for x, y, v, n in want)
    again = merge_by_key(merge_by_key(t, b, ["a", "b"]).drop("is_new"), b, ["a", "b"]).drop("is_new")
    assert rows_of_spark(again) == rows_of_spark(merge_by_key(t, b, ["a", "b"]).drop("is_new"))


def test_results_do_not_depend_on_partition_count(spark, sf01):
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "1")
        one = rows_of_spark(sales.daily_sales(spark, sf01))
        spark.conf.set(key, "13")
        many = rows_of_spark(sales.daily_sales(spark, sf01))
    finally:
        spark.conf.set(key, old)
    assert one == many
