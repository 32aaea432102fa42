"""Keyed tables that get more buckets as they grow."""

import pytest
from pyspark.sql import functions as F

from salesmart.session import run_database
from salesmart.sources import replica
from salesmart.sources.buckets import BUCKET_COL, bucket_of, givers


def _rows(spark, ids, value):
    return spark.createDataFrame([(i, value) for i in ids], "id long, value string")


def test_a_new_bucket_takes_rows_from_its_giver_only(spark):
    ids = spark.range(3000)
    for before, after in ((1, 2), (5, 6), (7, 12), (8, 9), (3, 40)):
        moved = ids.select(bucket_of("id", before).alias("old"), bucket_of("id", after).alias("new")).distinct().collect()
        assert {r.old for r in moved if r.old != r.new} == givers(before, range(before, after))
        assert all(r.new >= before for r in moved if r.old != r.new) and {r.new for r in moved} == set(range(after))


def test_a_small_batch_on_a_large_table_leaves_most_files_alone(spark):
    table = f"{run_database(spark, 't')}.things"
    replica.upsert(spark, table, _rows(spark, range(2000), "old"), "id", bucket_rows=50)
    before = set(spark.table(table).inputFiles())
    counts = replica.upsert(spark, table, _rows(spark, [7, 1999, 5000], "new"), "id", bucket_rows=50)
    assert counts == {"read": 3, "inserted": 1, "updated": 2}
    spark.catalog.refreshTable(table)
    # Three keys and one split touch five buckets at most.
    assert len(before) == 40 and len(before & set(spark.table(table).inputFiles())) >= 35
    assert {r.id for r in spark.table(table).filter("value = 'new'").collect()} == {7, 1999, 5000}


def test_buckets_grow_with_the_table_also_after_an_interruption(spark, monkeypatch):
    table = f"{run_database(spark, 't')}.things"
    for start in range(0, 300, 100):
        replica.upsert(spark, table, _rows(spark, range(start, start + 100), "x"), "id", bucket_rows=20)
    replace = replica.replace_partitions

    def interrupted(spark, name, rows, part_col, parts):
        # The new buckets are written, the old ones not yet.
        replace(spark, name, rows.filter(F.col(part_col) >= 15), part_col, [p for p in parts if p >= 15])
        raise RuntimeError("lost")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(replica, "merge_into", lambda *a: {"read": 100, "inserted": 100, "updated": 0})
        broken.setattr(replica, "replace_partitions", interrupted)
        replica.upsert(spark, table, _rows(spark, [1], "x"), "id", bucket_rows=20)
    replica.upsert(spark, table, _rows(spark, range(250, 400), "y"), "id", bucket_rows=20)
    rows = spark.table(table).select("id", BUCKET_COL, "value").collect()
    assert sorted(r.id for r in rows) == list(range(400))
    assert {r.id for r in rows if r.value == "y"} == set(range(250, 400))
    assert len({r[BUCKET_COL] for r in rows}) >= 20
