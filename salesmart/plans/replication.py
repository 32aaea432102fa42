"""Nightly replication jobs: day replacement, keyed upserts, full snapshots, and the run over all tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import replication as ops
from salesmart.operators.changefeed import state_as_of
from salesmart.plans.common import RUN_TIME
from salesmart.session import run_database, run_folder
from salesmart.sources import replica
from salesmart.sources.tables import Tables

AUDIT_SCHEMA = ("table string, strategy string, status string, days int, read bigint, written bigint, "
                "inserted bigint, updated bigint, emptied_days int, deleted bigint, lost bigint, added bigint")
DAY_AUDIT_SCHEMA = "table string, day date, read bigint, written bigint, deleted bigint, lost bigint, added bigint"
UPSERT_COUNTS_SCHEMA = "table string, run_at timestamp_ntz, read bigint, inserted bigint, updated bigint"
CHANGES = ("deleted", "lost", "added")


def changed_days(spark: SparkSession, folder: str, t: dt.datetime = RUN_TIME) -> DataFrame:
    """Creation days each day-replicated table must reload for a run at ``t``, with the rows that touched them."""
    tables = Tables(spark, folder)
    w = ops.Window(t)
    parts = [ops.changed_days(getattr(tables, name), w, spec.floor).select(F.lit(name).alias("table"), "day", "rows")
             for name, spec in ops.DAY_SPECS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _day_sync(spark: SparkSession, folder: str, name: str, t: dt.datetime, database: str | None = None) -> DataFrame:
    """Replace the changed days in the table's replica, record the counts, and read those days back.

    Without ``database`` the replica starts empty in a database of its own. Rows read and
    written per day are added to the table ``day_counts`` beside the replica.
    """
    db = database or run_database(spark, "replica")
    src = getattr(Tables(spark, folder), name)
    spec, w = ops.DAY_SPECS[name], ops.Window(t)
    counts = sync_days(spark, src, f"{db}.{name}", spec, w)
    days = [r.day for r in counts.select("day").collect()]
    if not days:
        return ops.day_rows(src, w, spec, days)
    counts.withColumn("run_at", F.lit(t).cast("timestamp_ntz")).write.mode("append").saveAsTable(f"{db}.day_counts")
    return spark.table(f"{db}.{name}").filter(F.col(ops.DAY_COL).isin(days))


def order_header_day_sync(spark: SparkSession, folder: str, t: dt.datetime = RUN_TIME,
                          database: str | None = None) -> DataFrame:
    """Order headers of every changed creation day as the replica holds them after the run (live statuses)."""
    return _day_sync(spark, folder, "shop_orders", t, database)


def order_line_day_sync(spark: SparkSession, folder: str, t: dt.datetime = RUN_TIME,
                        database: str | None = None) -> DataFrame:
    """Order lines of every changed creation day (45-day look-back floor) after the run."""
    return _day_sync(spark, folder, "order_lines", t, database)


def order_return_day_sync(spark: SparkSession, folder: str, t: dt.datetime = RUN_TIME,
                          database: str | None = None) -> DataFrame:
    """Returns of every changed creation day (45-day look-back floor) after the run."""
    return _day_sync(spark, folder, "order_returns", t, database)


def delivery_receipt_day_sync(spark: SparkSession, folder: str, t: dt.datetime = RUN_TIME,
                              database: str | None = None) -> DataFrame:
    """Delivery receipts of every changed creation day (45-day look-back floor) after the run."""
    return _day_sync(spark, folder, "delivery_receipts", t, database)


def visit_day_sync(spark: SparkSession, folder: str, t: dt.datetime = RUN_TIME,
                   database: str | None = None) -> DataFrame:
    """Sales visits of every changed creation day (no look-back floor) after the run."""
    return _day_sync(spark, folder, "visit_items", t, database)


def followup_day_sync(spark: SparkSession, folder: str, t: dt.datetime = RUN_TIME,
                      database: str | None = None) -> DataFrame:
    """Key-account follow-ups of every changed creation day (no look-back floor) after the run."""
    return _day_sync(spark, folder, "followups", t, database)


def sync_days(spark: SparkSession, src: DataFrame, table: str, spec: ops.DaySpec, w: ops.Window) -> DataFrame:
    """Replace each changed creation day of the day-partitioned replica ``table`` wholly.

    Only the list of changed days (bounded by the calendar) comes to the driver. New data is
    written before old is removed; a changed day left without rows is dropped; other days are
    untouched. Re-running after a stop recomputes the same days and gives the same replica.
    Returns per changed day the rows read (updated in the window), written and deleted, and how
    many ids the day lost and gained: its ids are noted before it is replaced and compared after.
    """
    touched = ops.changed_days(src, w, spec.floor)
    read = {r.day: r.rows for r in touched.collect()}
    days = sorted(read)
    if not days:
        return spark.createDataFrame([], DAY_AUDIT_SCHEMA)
    rows = ops.day_rows(src, w, spec, days)

    def ids() -> DataFrame:
        held = spark.table(table) if replica.exists(spark, table) else rows.limit(0)
        return held.filter(F.col(ops.DAY_COL).isin(days)).select(F.col(ops.DAY_COL).alias("day"), "id")

    with replica.staged(spark, table, ids()) as before:
        replica.replace_partitions(spark, table, rows, ops.DAY_COL, days)
        changes = {r.day: r for r in ops.day_changes(before, ids()).collect()}
    none = Row(written=0, deleted=0, lost=0, added=0)
    return spark.createDataFrame(
        [(spec.table, d, read[d], c.written, c.deleted, c.lost, c.added) for d in days for c in [changes.get(d, none)]],
        DAY_AUDIT_SCHEMA)


def sync_upsert(spark: SparkSession, src: DataFrame, table: str, w: ops.Window) -> dict:
    """Upsert the rows updated in the window (latest per id) into ``table``; nothing is deleted.

    The counts of rows read, inserted and updated are returned and added to ``upsert_counts`` beside the table.
    """
    counts = replica.upsert(spark, table, ops.upsert_batch(src, w), "id")
    database, name = table.rsplit(".", 1)
    spark.createDataFrame([(name, w.t, counts["read"], counts["inserted"], counts["updated"])], UPSERT_COUNTS_SCHEMA).write \
        .mode("append").saveAsTable(f"{database}.upsert_counts")
    return counts


def seed_replica(spark: SparkSession, src: DataFrame, table: str, t: dt.datetime,
                 spec: ops.DaySpec | None = None) -> None:
    """First load of a replica: the source state at ``t``, by day when a day spec is given, else by key."""
    state = state_as_of(src, t)
    if spec is not None:
        state = state.withColumn(ops.DAY_COL, F.to_date("created_at"))
        if spec.keep is not None:
            state = state.filter(spec.keep())
        if spec.transform is not None:
            state = spec.transform(state)
        replica.create(spark, table, state, ops.DAY_COL)
    else:
        replica.create_keyed(spark, table, state, "id")


def _seed_missing(spark: SparkSession, tables: Tables, database: str, names: Iterable[str], t: dt.datetime) -> None:
    """First load, as of ``t``, of the replicas that the database lacks."""
    for name in names:
        if not replica.exists(spark, f"{database}.{name}"):
            seed_replica(spark, getattr(tables, name), f"{database}.{name}", t, ops.DAY_SPECS.get(name))


def _upserted_replica(spark: SparkSession, folder: str, name: str, t: dt.datetime, database: str | None) -> DataFrame:
    """Run the nightly upsert on a replica and read it back; a missing one first gets the previous day's state."""
    db = database or run_database(spark, "replica")
    tables, w = Tables(spark, folder), ops.Window(t)
    _seed_missing(spark, tables, db, [name], w.start)
    sync_upsert(spark, getattr(tables, name), f"{db}.{name}", w)
    return spark.table(f"{db}.{name}").drop(replica.BUCKET_COL)


def customer_upsert_sync(spark: SparkSession, folder: str, t: dt.datetime = RUN_TIME,
                         database: str | None = None) -> DataFrame:
    """The customer replica after the nightly upsert of customers changed in the window."""
    return _upserted_replica(spark, folder, "stores", t, database).select(*Tables(spark, folder).stores.columns)


def master_upsert_sync(spark: SparkSession, folder: str, t: dt.datetime = RUN_TIME,
                       database: str | None = None) -> DataFrame:
    """Branch and product replicas after the nightly upsert: (table, id, name, updated_at) per row."""
    parts = [_upserted_replica(spark, folder, name, t, database)
             .select(F.lit(name).alias("table"), "id", "name", "updated_at") for name in ("branches", "products")]
    return parts[0].unionByName(parts[1])


def refresh_staff(spark: SparkSession, employees: DataFrame, database: str, location_root: str) -> dict:
    """Replace the staff replica and its role bridge by full snapshots, each swapped in after it is written."""
    replica.replace_snapshot(spark, f"{database}.employees", employees, location_root)
    replica.replace_snapshot(spark, f"{database}.employee_roles", ops.role_bridge(employees), location_root)
    return {"read": spark.table(f"{database}.employees").count(),
            "written": spark.table(f"{database}.employee_roles").count()}


def employee_full_refresh(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The role bridge after a full refresh of the staff replica from the roster."""
    db = database or run_database(spark, "replica")
    refresh_staff(spark, Tables(spark, folder).employees, db, run_folder(spark, "snapshots"))
    return spark.table(f"{db}.employee_roles")


def replicate(spark: SparkSession, folder: str, database: str, t: dt.datetime, plan: ops.RunPlan = ops.RunPlan(),
              location_root: str | None = None) -> DataFrame:
    """Run every table's nightly replication by its strategy; one audit row per table.

    A failing table is reported and the others still run; the status is the real outcome.
    """
    tables = Tables(spark, folder)
    w = ops.Window(t)
    audit = []
    for name, spec in plan.days.items():
        try:
            per_day = sync_days(spark, getattr(tables, name), f"{database}.{name}", spec, w).collect()
            audit.append((name, "by_day", "succeeded" if per_day else "no changed day", len(per_day),
                          sum(r.read for r in per_day), sum(r.written for r in per_day), None, None,
                          sum(1 for r in per_day if r.written == 0), *(sum(r[c] for r in per_day) for c in CHANGES)))
        except Exception as exc:  # reported per table, the run goes on
            audit.append((name, "by_day", f"failed: {exc}", *[None] * 9))
    for name in plan.upserts:
        try:
            c = sync_upsert(spark, getattr(tables, name), f"{database}.{name}", w)
            audit.append((name, "upsert", "succeeded", None, c["read"], c["inserted"] + c["updated"], c["inserted"],
                          c["updated"], *[None] * 4))
        except Exception as exc:  # reported per table, the run goes on
            audit.append((name, "upsert", f"failed: {exc}", *[None] * 9))
    for name in plan.full:
        try:
            c = refresh_staff(spark, getattr(tables, name), database, location_root or run_folder(spark, "snapshots"))
            audit.append((name, "full", "succeeded", None, c["read"], c["read"], *[None] * 6))
        except Exception as exc:  # reported per table, the run goes on
            audit.append((name, "full", f"failed: {exc}", *[None] * 9))
    return spark.createDataFrame(audit, AUDIT_SCHEMA)


def replication_run(spark: SparkSession, folder: str, t: dt.datetime = RUN_TIME,
                    database: str | None = None) -> DataFrame:
    """Run the nightly replication of every table and audit it; missing replicas first get the previous night's state."""
    db = database or run_database(spark, "replica")
    _seed_missing(spark, Tables(spark, folder), db, [*ops.DAY_SPECS, *ops.UPSERT_TABLES], t - dt.timedelta(days=1))
    return replicate(spark, folder, db, t)


def replication_day_audit(spark: SparkSession, folder: str, t: dt.datetime = RUN_TIME,
                          database: str | None = None) -> DataFrame:
    """Per day-replicated table and changed creation day: rows read and rows written in one run.

    ``read`` counts the source rows updated in the window that were created on the day;
    ``written`` counts the rows the replica holds for that day after the run (0 when the day
    was emptied and dropped). Missing replicas first get the previous night's state.
    """
    db = database or run_database(spark, "replica")
    tables, w = Tables(spark, folder), ops.Window(t)
    _seed_missing(spark, tables, db, ops.DAY_SPECS, t - dt.timedelta(days=1))
    audit = spark.createDataFrame([], DAY_AUDIT_SCHEMA)
    for name, spec in ops.DAY_SPECS.items():
        audit = audit.unionByName(sync_days(spark, getattr(tables, name), f"{db}.{name}", spec, w))
    return audit


def replica_deletion_audit(spark: SparkSession, folder: str, t: dt.datetime = RUN_TIME,
                           database: str | None = None) -> DataFrame:
    """Rows deleted, written, lost and added by every nightly run up to ``t``, for each day it reloaded.

    The figures are those that the runs themselves record when they start from an empty replica and
    miss no night, worked out from the change feeds at once instead of run by run. They are stored
    in ``deletion_audit`` of the database; runs that it holds already are left as they are.
    """
    db = database or run_database(spark, "replica")
    tables = Tables(spark, folder)
    found = None
    for name, spec in ops.DAY_SPECS.items():
        part = ops.run_changes(getattr(tables, name), t, spec).select(F.lit(name).alias("table"), "run_at", "day", "deleted",
                                                                      "written", "lost", "added")
        found = part if found is None else found.unionByName(part)
    audit = f"{db}.deletion_audit"
    if replica.exists(spark, audit):
        found = found.join(spark.table(audit).select("table", "run_at", "day"), ["table", "run_at", "day"], "left_anti")
    found.write.mode("append").saveAsTable(audit)
    return spark.table(audit).filter(F.col("run_at") <= F.lit(t).cast("timestamp_ntz"))


DRIFT_TIME = dt.datetime(2026, 11, 1)
DRIFT_TABLES = ("shop_orders", "order_lines", "order_returns", "delivery_receipts")


def replica_drift_repair(spark: SparkSession, folder: str, t: dt.datetime = DRIFT_TIME,
                         database: str | None = None) -> DataFrame:
    """Find the replica days that the look-back of nightly runs left stale, reload them as of ``t``, and list them.

    Rows created more than the look-back ago may still change, and no nightly run picks that
    up. Only the listed days are rewritten. Without ``database`` the reloaded days go to a
    database of their own.
    """
    db = database or run_database(spark, "replica")
    tables = Tables(spark, folder)
    found = None
    for name in DRIFT_TABLES:
        src = getattr(tables, name)
        stale = ops.stale_days(src, t).select(F.lit(name).alias("table"), "day", "last_reload", "ids", "stale")
        listed = stale.collect()                     # at most one row per calendar day
        days = [r.day for r in listed]
        if days:
            rows = ops.day_rows(src, ops.Window(t), ops.DAY_SPECS[name], days)
            replica.replace_partitions(spark, f"{db}.{name}", rows, ops.DAY_COL, days)
        known = spark.createDataFrame(listed, stale.schema)
        found = known if found is None else found.unionByName(known)
    return found
