"""Warehouse models and merges against DuckDB SQL, plus the load job's idempotence."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart.plans import warehouse
from salesmart.session import run_database
from tests.oracle import assert_matches

PLANS = Path(warehouse.__file__).parent
NAMES = ["order_fact_build", "customer_dimension_refresh", "order_fact_merge", "customer_dimension_merge",
         "late_return_fact_repair"]


def test_fact_has_41_columns(spark, sf001):
    assert warehouse.order_fact_build(spark, sf001).columns == warehouse.ops.FACT_COLUMNS


def test_load_is_idempotent_and_reports_missing_targets(spark, sf001):
    db = run_database(spark, "wh_test")
    window = (dt.datetime(2026, 6, 20), dt.datetime(2026, 7, 1))
    skipped = warehouse.load_warehouse(spark, sf001, db, *window).collect()
    assert {r.status for r in skipped} == {"skipped: target missing"}
    warehouse.load_warehouse(spark, sf001, db, *window, create_missing=True).collect()
    fact1 = sorted(spark.table(f"{db}.order_fact").collect())
    dim1 = sorted(spark.table(f"{db}.customer_dimension").drop("key_bucket").collect())
    again = {r.model: r for r in warehouse.load_warehouse(spark, sf001, db, *window).collect()}
    assert again["order_fact"].inserted == 0 and again["order_fact"].updated == again["order_fact"].read
    assert again["customer_dimension"].inserted == 0
    assert sorted(spark.table(f"{db}.order_fact").collect()) == fact1
    assert sorted(spark.table(f"{db}.customer_dimension").drop("key_bucket").collect()) == dim1


def test_load_run_counts_agree_with_the_merged_fact(spark, sf001):
    report = {(r.phase, r.model): r for r in warehouse.warehouse_load_run(spark, sf001).collect()}
    assert {r.status for r in report.values()} == {"succeeded"}
    merged = warehouse.order_fact_merge(spark, sf001)
    nightly = report[("nightly", "order_fact")]
    assert nightly.target_rows == merged.count()
    assert nightly.inserted == merged.filter(F.col("is_new")).count()
    assert nightly.target_rows == report[("initial", "order_fact")].target_rows + nightly.inserted
    dim = report[("nightly", "customer_dimension")]
    assert dim.inserted + dim.updated == dim.read
    assert dim.target_rows == report[("initial", "customer_dimension")].target_rows + dim.inserted


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_fact_merge_rewrites_only_the_days_its_batch_touches(spark, request, scale):
    folder = request.getfixturevalue(scale)
    db = run_database(spark, "wh_days")
    table = f"{db}.order_fact"
    warehouse.load_warehouse(spark, folder, db, *warehouse.FACT_TARGET_WINDOW, models=("order_fact",),
                             create_missing=True)
    before = set(spark.table(table).inputFiles())
    warehouse.load_warehouse(spark, folder, db, *warehouse.BATCH_WINDOW, models=("order_fact",))
    spark.catalog.refreshTable(table)
    after = set(spark.table(table).inputFiles())
    batch_days = {r[0] for r in warehouse.build_order_fact(warehouse.Tables(spark, folder), *warehouse.BATCH_WINDOW)
                  .select(F.to_date("orders_created_time")).distinct().collect()}

    def day_of(path):
        part = [p for p in path.split("/") if p.startswith(f"{warehouse.FACT_PART}=")][0]
        return part.split("=", 1)[1]

    untouched = {f for f in before if day_of(f) not in {str(d) for d in batch_days}}
    assert untouched and untouched <= after
    assert not ({f for f in before if f not in untouched} & after)
    cols = ["order_id", "product_id", "order_return_id", "composite_id", "settlement_time", "unit_price",
            "ud_quantity", "return_ud_quantity", "orders_updated_time"]
    expected = sorted(warehouse.order_fact_merge(spark, folder).select(*cols).collect())
    assert sorted(spark.table(table).select(*cols).collect()) == expected


def test_merge_audit_counts_what_a_plain_replay_counts(spark, sf001):
    audit = {(r.model, r.run_at): tuple(r)[2:] for r in warehouse.warehouse_merge_audit(spark, sf001).collect()}
    tables = warehouse.Tables(spark, sf001)
    for model, keys in (("order_fact", warehouse.ops.FACT_KEY), ("customer_dimension", ["store_id"])):
        first = {"order_fact": dt.datetime(2026, 5, 1), "customer_dimension": dt.datetime(2026, 1, 1)}[model]
        timed = [(tuple(r)[1:], r[0]) for r in warehouse._build(tables, model, first, dt.datetime(2026, 7, 1))
                 .select(warehouse.WINDOW_COLUMN[model], *keys).collect()]
        target = [key for key, at in timed if at <= dt.datetime(2026, 6, 24)]
        for run in warehouse.AUDIT_RUNS:
            batch = [key for key, at in timed if run - dt.timedelta(days=2) <= at <= run]
            known, given = set(target), set(batch)
            inserted = sum(key not in known for key in batch)
            target = [key for key in target if key not in given] + batch
            assert audit[(model, run)] == (len(batch), inserted, len(batch) - inserted, len(target))


def test_a_night_reads_only_its_own_days_of_the_prepared_model(spark, sf001):
    start, end, recent = dt.datetime(2026, 5, 1), dt.datetime(2026, 7, 1), dt.datetime(2026, 6, 23)
    rows = warehouse._prepared(spark, sf001, "order_fact", start, end, recent)
    built = warehouse.build_order_fact(warehouse.Tables(spark, sf001), start, end)
    for window in ((start, recent), (recent, dt.datetime(2026, 6, 25)), (dt.datetime(2026, 6, 29), end)):
        held = rows(*window)
        assert sorted(map(str, held.collect())) == sorted(map(str, built.filter(
            warehouse._between("settlement_time", *window)).collect()))
        scan, = (x for x in held._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in x)
        assert ("stored_day" in scan.split("PartitionFilters: [")[1].split("PushedFilters")[0]) == (window[0] >= recent)


def test_merge_tells_how_the_table_has_grown_with_repeated_and_missing_keys(spark):
    table = f"{run_database(spark, 'wh_grown')}.things"
    schema = "id long, value string, day int"
    # Two rows each of key 1 and of the missing key, and a row without a day.
    first = [(1, "a", 1), (1, "b", 1), (None, "c", 1), (None, "d", 1), (2, "e", 2), (3, "f", None)]
    assert warehouse.replica.merge_into(spark, table, spark.createDataFrame(first, schema), ["id"], "day")["grown"] == 6
    for batch, expected in (
        ([(1, "g", 1), (None, "h", 1), (None, "i", 1), (None, "j", 1)], (4, 0, 4, 0)),
        ([(4, "k", 1), (4, "l", 1), (2, "m", 2)], (3, 2, 1, 2)),
        ([], (0, 0, 0, 0)),
    ):
        before = spark.table(table).count()
        counts = warehouse.replica.merge_into(spark, table, spark.createDataFrame(batch, schema), ["id"], "day")
        assert tuple(counts.values()) == expected
        assert spark.table(table).count() == before + counts["grown"]


def test_repair_replaces_affected_orders_only(spark, sf001):
    db = run_database(spark, "wh_repair")
    table = f"{db}.order_fact"
    warehouse.load_warehouse(spark, sf001, db, dt.datetime(2026, 4, 1), dt.datetime(2026, 7, 1), ("order_fact",), True)
    whole = sorted(map(str, spark.table(table).collect()))
    # As a load before the returns left it: no return on any row.
    stale = spark.table(table).withColumn("order_return_id", F.lit(None).cast("bigint")).distinct()
    warehouse.replica.create(spark, f"{db}.stale", stale, warehouse.FACT_PART)
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"ALTER TABLE {db}.stale RENAME TO {table}")
    before = {str(r): r.order_id for r in spark.table(table).collect()}
    repaired = {r.order_id for r in warehouse.late_return_fact_repair(spark, sf001, database=db).collect()}
    after = {str(r): r.order_id for r in spark.table(table).collect()}
    assert repaired
    assert {r for r, o in after.items() if o not in repaired} == {r for r, o in before.items() if o not in repaired}
    fixed = {r for r, o in after.items() if o in repaired}
    assert {r for r in whole if r in fixed} and not {r for r in fixed if r in before and r not in whole}
    warehouse.late_return_fact_repair(spark, sf001, database=db)
    assert {str(r) for r in spark.table(table).collect()} == set(after)


def test_merges_refresh_a_standing_warehouse_and_keep_their_counts(spark, sf001):
    db = run_database(spark, "wh_standing")
    first = {str(r[:-1]) for r in warehouse.order_fact_merge(spark, sf001, db).collect()}
    again = warehouse.order_fact_merge(spark, sf001, db).collect()
    assert {str(r[:-1]) for r in again} == first and not any(r.is_new for r in again)
    stores = {tuple(r)[:-1] for r in warehouse.customer_dimension_merge(spark, sf001, db).collect()}
    assert {tuple(r)[:-1] for r in warehouse.customer_dimension_merge(spark, sf001, db).collect()} == stores
    report = warehouse.warehouse_load_run(spark, sf001, db).collect()
    assert {r.phase for r in report} == {"nightly"} and all(r.inserted == 0 for r in report)
    counts = spark.table(f"{db}.merge_counts").filter(F.col("window_end") == warehouse.BATCH_WINDOW[1]).collect()
    for model in warehouse.MODELS:
        night, *reruns = sorted((r for r in counts if r.model == model), key=lambda r: -r.inserted)
        assert night.read == night.inserted + night.updated and len(reruns) == 2
        assert all((r.read, r.inserted, r.updated) == (night.read, 0, night.read) for r in reruns)


def test_repair_removes_the_rows_of_an_order_that_has_none_any_more(spark, sf001):
    db = run_database(spark, "wh_emptied")
    table = f"{db}.order_fact"
    warehouse.load_warehouse(spark, sf001, db, dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1), ("order_fact",), True)
    order = spark.table(table).first()
    batch = spark.table(table).limit(0)
    other = spark.table(table).filter(F.col("order_id") != order.order_id).count()
    gone = spark.createDataFrame([(order.order_id, order[warehouse.FACT_PART])], f"order_id long, {warehouse.FACT_PART} date")
    counts = warehouse.replica.merge_into(spark, table, batch, ["order_id"], warehouse.FACT_PART, replaced=gone)
    assert counts["read"] == 0
    spark.catalog.refreshTable(table)
    assert spark.table(table).filter(F.col("order_id") == order.order_id).isEmpty() and spark.table(table).count() == other
