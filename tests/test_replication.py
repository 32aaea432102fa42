"""Nightly replication: outputs against DuckDB SQL, and the replica-writing steps on small hand-made rows."""

import datetime as dt
import decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart.operators import replication as ops
from salesmart.plans import replication
from salesmart.session import run_database, run_folder
from salesmart.sources.tables import SCHEMAS
from tests.oracle import assert_matches

PLANS = Path(replication.__file__).parent
NAMES = ["changed_days", "order_header_day_sync", "order_line_day_sync", "order_return_day_sync",
         "delivery_receipt_day_sync", "visit_day_sync", "followup_day_sync", "customer_upsert_sync",
         "master_upsert_sync", "employee_full_refresh", "replica_drift_repair"]
T = dt.datetime(2026, 7, 1)


def _orders(spark, rows):
    cols = [c.split(" ")[0] for c in SCHEMAS["shop_orders"].split(", ")]
    full = [{**dict.fromkeys(cols), **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], SCHEMAS["shop_orders"])


def D(day, hour=10):
    return dt.datetime(2026, 6, day, hour)


def test_day_replacement_empties_days_and_leaves_others(spark):
    spec = ops.DAY_SPECS["shop_orders"]
    base = dict(store_id=1, dc_id=1, site_id=1, serviceman_id=5, money=decimal.Decimal("1.00"), receive_time="0000-00-00 00:00:00")
    before = _orders(spark, [
        dict(base, id=1, status="DONE", created_at=D(10), updated_at=D(10)),
        dict(base, id=2, status="DONE", created_at=D(11), updated_at=D(11)),
        dict(base, id=3, status="CONFIRMED", created_at=D(12), updated_at=D(12)),
    ])
    # The only order of June 10 is cancelled and order 3 moves on, both inside the window of the run at T.
    after = before.unionByName(_orders(spark, [
        dict(base, id=1, status="CANCELED", created_at=D(10), updated_at=D(30, 12)),
        dict(base, id=3, status="DELIVERED", created_at=D(12), updated_at=D(30, 13)),
    ]))
    db = run_database(spark, "t")
    table = f"{db}.orders"
    replication.seed_replica(spark, before, table, T - dt.timedelta(days=1), spec)
    w = ops.Window(T)
    audit = {r.day: r for r in replication.sync_days(spark, after, table, spec, w).collect()}
    assert set(audit) == {dt.date(2026, 6, 10), dt.date(2026, 6, 12)}
    assert audit[dt.date(2026, 6, 10)].written == 0
    got = {(r.id, r.status, r.created_date) for r in spark.table(table).collect()}
    assert got == {(2, "DONE", dt.date(2026, 6, 11)), (3, "DELIVERED", dt.date(2026, 6, 12))}
    parts = {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert parts == {"created_date=2026-06-11", "created_date=2026-06-12"}
    assert spark.table(table).schema["receive_time"].dataType.simpleString() == "timestamp_ntz"
    replication.sync_days(spark, after, table, spec, w).collect()
    assert {(r.id, r.status, r.created_date) for r in spark.table(table).collect()} == got


def test_no_changed_day_writes_nothing(spark):
    spec = ops.DAY_SPECS["shop_orders"]
    base = dict(store_id=1, dc_id=1, site_id=1, serviceman_id=5, money=decimal.Decimal("1.00"))
    src = _orders(spark, [dict(base, id=1, status="DONE", created_at=D(1), updated_at=D(2))])
    db = run_database(spark, "t")
    out = replication.sync_days(spark, src, f"{db}.orders", spec, ops.Window(T)).collect()
    assert out == [] and not spark.catalog.tableExists(f"{db}.orders")


def test_floor_ignores_old_creations(spark):
    base = dict(store_id=1, dc_id=1, site_id=1, serviceman_id=5, money=decimal.Decimal("1.00"))
    old = dt.datetime(2026, 5, 16, 9)
    src = _orders(spark, [dict(base, id=1, status="DONE", created_at=old, updated_at=D(30, 9))])
    assert ops.changed_days(src, ops.Window(T), floor=True).count() == 0
    assert ops.changed_days(src, ops.Window(T), floor=False).count() == 1


def test_upsert_never_deletes_and_reruns_cleanly(spark, sf001):
    db = run_database(spark, "t")
    table = f"{db}.stores"
    src = spark.read.schema(SCHEMAS["stores"]).parquet(f"{sf001}/stores.parquet")
    w = ops.Window(T)
    replication.seed_replica(spark, src, table, w.start)
    extra = spark.table(table).limit(1).withColumn("id", F.lit(-1).cast("bigint"))
    extra.write.insertInto(table)
    first = replication.sync_upsert(spark, src, table, w)
    noted, = spark.table(f"{db}.upsert_counts").collect()
    assert (noted.table, noted.run_at, noted.read, noted.inserted, noted.updated) == ("stores", T, *first.values())
    snapshot = sorted(spark.table(table).collect())
    again = replication.sync_upsert(spark, src, table, w)
    assert again["inserted"] == 0 and again["updated"] == first["read"]
    assert sorted(spark.table(table).collect()) == snapshot
    assert spark.table(table).filter("id = -1").count() == 1


def test_full_refresh_with_empty_source_empties_both(spark, sf001):
    db = run_database(spark, "t")
    emp = spark.read.schema(SCHEMAS["employees"]).parquet(f"{sf001}/employees.parquet")
    root = run_folder(spark, "snap")
    replication.refresh_staff(spark, emp, db, root)
    assert spark.table(f"{db}.employees").count() == emp.count()
    replication.refresh_staff(spark, emp.limit(0), db, root)
    assert spark.table(f"{db}.employees").count() == 0
    assert spark.table(f"{db}.employee_roles").count() == 0


def test_replication_run_reports_every_table(spark, sf001):
    db = run_database(spark, "t")
    rows = {r.table: r for r in replication.replication_run(spark, sf001, database=db).collect()}
    held = {name: set(spark.table(f"{db}.{name}").inputFiles()) for name in ("visit_items", "order_lines")}
    again = {r.table: r for r in replication.replication_run(spark, sf001, database=db).collect()}
    # A second run takes the replicas as they are: it finds nothing new and leaves unchanged days' files alone.
    assert all(again[name].inserted == 0 and again[name].read == rows[name].read for name in ops.UPSERT_TABLES)
    assert all(again[name].written == rows[name].written for name in ops.DAY_SPECS)
    for name, files in held.items():
        spark.catalog.refreshTable(f"{db}.{name}")
        assert files & set(spark.table(f"{db}.{name}").inputFiles())
    assert set(rows) == set(ops.DAY_SPECS) | set(ops.UPSERT_TABLES) | {"employees"}
    assert all(not r.status.startswith("failed") for r in rows.values())


def test_day_replacement_is_partition_scoped_under_static_default(spark):
    spec = ops.DAY_SPECS["shop_orders"]
    base = dict(store_id=1, dc_id=1, site_id=1, serviceman_id=5, money=decimal.Decimal("1.00"))
    before = _orders(spark, [dict(base, id=1, status="DONE", created_at=D(10), updated_at=D(10)),
                             dict(base, id=2, status="DONE", created_at=D(11), updated_at=D(11))])
    after = before.unionByName(_orders(spark, [dict(base, id=2, status="RECEIVED", created_at=D(11),
                                                    updated_at=D(30, 12))]))
    db = run_database(spark, "t")
    table = f"{db}.orders"
    replication.seed_replica(spark, before, table, T - dt.timedelta(days=1), spec)
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        replication.sync_days(spark, after, table, spec, ops.Window(T)).collect()
    finally:
        spark.conf.set(key, old)
    assert {(r.id, r.status) for r in spark.table(table).collect()} == {(1, "DONE"), (2, "RECEIVED")}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_day_audit_counts_read_and_written_rows(spark, request, scale):
    folder = request.getfixturevalue(scale)
    audit = {(r.table, r.day): (r.read, r.written) for r in replication.replication_day_audit(spark, folder).collect()}
    changed = {(r.table, r.day): r.rows for r in replication.changed_days(spark, folder).collect()}
    assert {k: v[0] for k, v in audit.items()} == changed
    for name in ops.DAY_SPECS:
        rows = replication._day_sync(spark, folder, name, T).groupBy(ops.DAY_COL).count().collect()
        per_day = {r[0]: r[1] for r in rows}
        days = {d for (table, d) in audit if table == name}
        assert {d: audit[(name, d)][1] for d in days} == {d: per_day.get(d, 0) for d in days}


def test_drift_repair_reloads_only_the_listed_days(spark, sf001):
    db = run_database(spark, "t")
    table, spec = f"{db}.shop_orders", ops.DAY_SPECS["shop_orders"]
    src = replication.Tables(spark, sf001).shop_orders
    replication.seed_replica(spark, src, table, dt.datetime(2026, 5, 1), spec)
    old = {tuple(r) for r in spark.table(table).collect()}
    found = replication.replica_drift_repair(spark, sf001, database=db).collect()
    days = {r.day for r in found if r.table == "shop_orders"}
    now = {tuple(r) for r in ops.day_rows(src, ops.Window(replication.DRIFT_TIME), spec, sorted(days)).collect()}
    assert days and now
    assert {tuple(r) for r in spark.table(table).collect()} == {r for r in old if r[-1] not in days} | now


def _replayed(rows, t, keep, floor):
    """Figures per run and reloaded day by running every night over rows in memory: (id, status, created, updated)."""
    replica, figures, day = {}, {}, dt.timedelta(days=1)
    run = dt.datetime.combine(min(r[3] for r in rows).date(), dt.time())
    while run <= t:
        days = {r[2].date() for r in rows if run - day <= r[3] <= run and (not floor or run - 45 * day <= r[2] <= run)}
        latest = {}
        for r in sorted(r for r in rows if r[3] <= run):
            latest[r[0]] = max(latest.get(r[0], r), r, key=lambda v: v[3])
        for d in days:
            old = replica.get(d, set())
            new = replica[d] = {i for i, r in latest.items() if r[2].date() == d and keep(r[1])}
            figures[run, d] = (len(old), len(new), len(old - new), len(new - old))
        run += day
    return figures


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_deletion_audit_agrees_with_running_every_night(spark, request, scale):
    folder = request.getfixturevalue(scale)
    db = run_database(spark, "t")
    found = replication.replica_deletion_audit(spark, folder, database=db).collect()
    for name, spec in ops.DAY_SPECS.items():
        src = getattr(replication.Tables(spark, folder), name)
        status = F.col("status") if name == "shop_orders" else F.lit("DONE")
        rows = [tuple(r) for r in src.select("id", status, "created_at", "updated_at").distinct().collect()]
        expected = _replayed(rows, T, lambda s: s in ops.LIVE_ORDER_STATUSES, spec.floor)
        assert {(r.run_at, r.day): (r.deleted, r.written, r.lost, r.added) for r in found if r.table == name} == expected
    again = replication.replica_deletion_audit(spark, folder, database=db)
    assert again.count() == len(found)


def test_a_run_counts_the_rows_it_deletes(spark):
    base = dict(store_id=1, dc_id=1, site_id=1, serviceman_id=5, money=decimal.Decimal("1.00"))
    first = _orders(spark, [dict(base, id=i, status="DONE", created_at=D(10), updated_at=D(10, 12)) for i in (1, 2, 3)])
    later = first.unionByName(_orders(spark, [dict(base, id=1, status="CANCELED", created_at=D(10), updated_at=D(30)),
                                              dict(base, id=4, status="DONE", created_at=D(10), updated_at=D(30))]))
    table, spec = f"{run_database(spark, 't')}.orders", ops.DAY_SPECS["shop_orders"]
    one, = replication.sync_days(spark, first, table, spec, ops.Window(dt.datetime(2026, 6, 11))).collect()
    two, = replication.sync_days(spark, later, table, spec, ops.Window(T)).collect()
    assert (one.deleted, one.written, one.lost, one.added) == (0, 3, 0, 3)
    assert (two.deleted, two.written, two.lost, two.added) == (3, 3, 1, 1)
