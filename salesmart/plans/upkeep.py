"""Upkeep jobs: statistics of replicated tables and compaction of a day-partitioned replica."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import upkeep as ops
from salesmart.operators.replication import DAY_COL, DAY_SPECS, Window
from salesmart.plans.common import RUN_TIME
from salesmart.plans.replication import seed_replica, sync_days
from salesmart.session import run_database
from salesmart.sources import replica
from salesmart.sources.tables import SCHEMAS, Tables
from salesmart.sources.versions import behind, publish

STATISTICS_TABLES = ("shop_orders", "order_lines", "stores")


def register_extracts(spark: SparkSession, folder: str, database: str, names) -> list[str]:
    """Catalog tables over the extract files, so statistics can be stored for the planner."""
    out = []
    for name in names:
        table = f"{database}.{name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({SCHEMAS[name]}) USING parquet "
                  f"LOCATION '{folder.rstrip('/')}/{name}.parquet'")
        out.append(table)
    return out


def refresh_statistics(spark: SparkSession, tables: dict[str, str]) -> tuple[DataFrame | None, list]:
    """Statistics for each table (label to catalog name); a failing table is reported, the others still run."""
    frames, failures = [], []
    for label, table in tables.items():
        try:
            ops.analyze(spark, table)
            frames.append(ops.column_statistics(spark.table(table), label))
        except Exception as exc:  # reported, the remaining tables still run
            failures.append((label, f"{type(exc).__name__}: {exc}"))
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out, failures


def table_statistics(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Per-column statistics of the replicated tables, also stored in the catalog for the planner.

    Tables that failed are listed with their errors in ``statistics_failures`` of the same database.
    """
    db = database or run_database(spark, "stats")
    tables = dict(zip(STATISTICS_TABLES, register_extracts(spark, folder, db, STATISTICS_TABLES)))
    stats, failures = refresh_statistics(spark, tables)
    spark.createDataFrame(failures, "table_name string, error string").write.mode("overwrite").saveAsTable(f"{db}.statistics_failures")
    if stats is None:
        return spark.createDataFrame([], ops.STATS_SCHEMA)
    return stats


def refresh_day_statistics(spark: SparkSession, table: str, days: Iterable[dt.date] | None = None,
                           part_col: str = DAY_COL) -> DataFrame:
    """Bring the stored per-day statistics of a day-partitioned table up to date and return them merged.

    Only ``days`` are read, such as those a replication run reloaded; days without rows lose their
    statistics. All days are read when the table has none yet. They lie in ``<table>_statistics``.
    """
    store, rows = f"{table}_statistics", spark.table(table)
    if days is None or not replica.exists(spark, store):
        days = [r[0] for r in rows.select(part_col).distinct().collect()]
    days = list(days)
    found = ops.day_statistics(rows.filter(F.col(part_col).isin(days)), part_col)
    replica.replace_partitions(spark, store, found, part_col, days)
    return ops.merged_statistics(spark.table(store), table.rsplit(".", 1)[-1])


def replica_statistics(spark: SparkSession, folder: str, t: dt.datetime = RUN_TIME, database: str | None = None) -> DataFrame:
    """Per-column statistics of the day replicas after the nightly run at ``t``, reading only the days it reloaded.

    Replicas that the database lacks first get the previous night's state and its statistics.
    """
    db, tables, found = database or run_database(spark, "replica"), Tables(spark, folder), None
    for name, spec in DAY_SPECS.items():
        table = f"{db}.{name}"
        if not replica.exists(spark, table):
            seed_replica(spark, getattr(tables, name), table, t - dt.timedelta(days=1), spec)
            refresh_day_statistics(spark, table)
        days = [r.day for r in sync_days(spark, getattr(tables, name), table, spec, Window(t)).collect()]
        part = refresh_day_statistics(spark, table, days)
        found = part if found is None else found.unionByName(part)
    return found


def compact_table(spark: SparkSession, table: str, part_col: str = DAY_COL, sort_cols=("id",)) -> dict:
    """Rewrite a partitioned catalog table into fewer, larger files, rows unchanged.

    The rows are written once, as a new version of the table, which then replaces the old one for
    all days at once. A reader sees the old files or the new ones, never some of each.
    """
    before = spark.table(table).inputFiles()
    laid_out = ops.compact(spark.table(behind(spark, table)), part_col, sort_cols)
    publish(spark, table, lambda version: laid_out.write.format("parquet").partitionBy(part_col).saveAsTable(version))
    return {"files_before": len(before), "files_after": len(spark.table(table).inputFiles())}


def table_compaction(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Compact the order-line replica of a database, kept by creation day, and return its rows.

    A missing replica is first loaded from the extracts, as parallel replication writes it: every
    task adds its own file to each day it holds.
    """
    table = f"{database or run_database(spark, 'compact')}.order_lines"
    if not replica.exists(spark, table):
        lines = spark.read.schema(SCHEMAS["order_lines"]).parquet(f"{folder.rstrip('/')}/order_lines.parquet")
        rows = lines.select("id", "parent_id", "product_id", "created_at", "updated_at",
                            F.to_date("created_at").alias(DAY_COL)).repartition(spark.sparkContext.defaultParallelism)
        publish(spark, table, lambda version: rows.write.partitionBy(DAY_COL).saveAsTable(version))
    compact_table(spark, table)
    return spark.table(table)
