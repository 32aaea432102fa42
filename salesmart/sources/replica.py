"""Replica and warehouse tables in the Spark catalog, and the three ways to refresh them.

* Day replacement: a table partitioned by ``created_date``; each changed day is rewritten
  wholly by dynamic partition overwrite (Spark stages the new files, then swaps the
  partition), and a changed day that ends up with no rows is dropped from the table.
* Keyed upsert: a table hash-partitioned on its key into ``key_bucket`` partitions, whose
  number grows with the table; only the buckets a batch touches are read, merged and rewritten.
* Keyed merge: a table partitioned by a value that never changes for a key; only the
  partitions a batch touches are merged and rewritten.
* Full snapshot: the new snapshot is written to its own location first, then the table is
  pointed at it, so readers see the old or the new rows, never a mix.

Each also writes to tables whose name is a view on a stored version (``versions``).
Only tables this module creates in the same call (staging tables) are dropped by it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.merge import merge_by_key, without_keys
from salesmart.sources.buckets import BUCKET_COL, BUCKET_ROWS, buckets_for, givers, with_bucket
from salesmart.sources.versions import behind

# Kept with a keyed table: its buckets, its rows, and the buckets it is being split into.
BUCKETS_PROPERTY = "salesmart.key_buckets"
ROWS_PROPERTY = "salesmart.rows"
SPLITTING_PROPERTY = "salesmart.splitting_to"


@contextmanager
def dynamic_overwrite(spark: SparkSession) -> Iterator[None]:
    """Overwrite only the partitions a write produces, whatever the session's default."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _literal(v) -> str:
    if isinstance(v, dt.datetime):
        return f"TIMESTAMP'{v.isoformat(sep=' ')}'"
    if isinstance(v, dt.date):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, str):
        return "'" + v.replace("'", "\\'") + "'"
    return str(v)


def _aligned(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Columns in the table's order, for position-based ``insertInto``."""
    return df.select(*spark.table(table).columns)


def _clustered(df: DataFrame, part_col: str) -> DataFrame:
    """Rows gathered by partition value before a write, so that not every task writes to every partition.

    Adaptive execution splits a very large partition over several tasks and merges small ones.
    """
    return df.hint("rebalance", part_col)


def create(spark: SparkSession, table: str, df: DataFrame, part_col: str | None = None) -> None:
    """Create ``table`` with the rows of ``df``, partitioned by ``part_col`` if given."""
    if part_col:
        _clustered(df, part_col).write.format("parquet").partitionBy(part_col).saveAsTable(table)
    else:
        df.write.format("parquet").saveAsTable(table)


@contextmanager
def staged(spark: SparkSession, table: str, rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` computed once into a table beside ``table``, which is dropped afterwards."""
    name = f"{table}__staged_{uuid.uuid4().hex[:8]}"
    try:
        rows.write.format("parquet").saveAsTable(name)
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, part_col: str,
                       parts: Iterable) -> list:
    """Make the partitions ``parts`` of ``table`` hold exactly ``rows``; other partitions are untouched.

    ``rows`` must hold only partitions listed in ``parts``. Listed partitions that get no
    rows are dropped afterwards, so a day emptied at the source is emptied in the table.
    The partitions written are observed during the write itself (one pass over ``rows``).
    Returns the partitions dropped.
    """
    table, parts = behind(spark, table), list(parts)
    seen = Observation("partitions")
    observed = rows.observe(seen, F.collect_set(F.col(part_col)).alias("parts"))
    if not exists(spark, table):
        create(spark, table, observed, part_col)
    elif parts:
        with dynamic_overwrite(spark):
            _clustered(_aligned(spark, table, observed), part_col).write.insertInto(table, overwrite=True)
    else:
        return []
    written = set(seen.get["parts"])
    empty = [p for p in parts if p not in written]
    for p in empty:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({part_col} = {_literal(p)})")
    return empty


def _set_properties(spark: SparkSession, table: str, values: dict[str, int]) -> None:
    listed = ", ".join(f"'{name}' = '{value}'" for name, value in values.items())
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({listed})")


def create_keyed(spark: SparkSession, table: str, df: DataFrame, key: str, bucket_rows: int = BUCKET_ROWS) -> int:
    """Create ``table`` hash-partitioned on ``key`` into buckets of about ``bucket_rows`` rows; returns its rows."""
    with staged(spark, table, df) as rows:
        count = rows.count()
        buckets = buckets_for(count, bucket_rows)
        create(spark, table, with_bucket(rows, key, buckets), BUCKET_COL)
    _set_properties(spark, table, {BUCKETS_PROPERTY: buckets, ROWS_PROPERTY: count})
    return count


def _split_buckets(spark: SparkSession, table: str, key: str, before: int, after: int) -> None:
    """Raise a keyed table's buckets from ``before`` to ``after``, rewriting only those that hand on rows.

    The goal is noted first. A split that was interrupted is done again by the next upsert; rows
    that then lie in their old and their new bucket are taken once.
    """
    _set_properties(spark, table, {SPLITTING_PROPERTY: after})
    touched = sorted(givers(before, range(before, after)) | set(range(before, after)))
    rows = spark.table(table).filter(F.col(BUCKET_COL).isin(touched)).dropDuplicates([key])
    with staged(spark, table, with_bucket(rows, key, after)) as moved:
        replace_partitions(spark, table, moved, BUCKET_COL, touched)
    _set_properties(spark, table, {BUCKETS_PROPERTY: after})
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{SPLITTING_PROPERTY}')")


def upsert(spark: SparkSession, table: str, batch: DataFrame, key: str, bucket_rows: int = BUCKET_ROWS) -> dict:
    """Upsert ``batch`` (one row per key) into ``table`` on ``key``; nothing is deleted.

    The table gets more buckets as it grows beyond ``bucket_rows`` rows in each. Returns the
    counts read, inserted and updated.
    """
    if not exists(spark, table):
        n = create_keyed(spark, table, batch, key, bucket_rows)
        return {"read": n, "inserted": n, "updated": 0}
    table = behind(spark, table)
    held = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    buckets = int(held[BUCKETS_PROPERTY])
    if SPLITTING_PROPERTY in held:
        goal = int(held[SPLITTING_PROPERTY])
        _split_buckets(spark, table, key, buckets, goal)
        buckets = goal
    counts = merge_into(spark, table, with_bucket(batch, key, buckets), [key], BUCKET_COL)
    rows = int(held[ROWS_PROPERTY]) + counts["inserted"]
    if counts["inserted"]:
        _set_properties(spark, table, {ROWS_PROPERTY: rows})
    if buckets_for(rows, bucket_rows) > buckets:
        _split_buckets(spark, table, key, buckets, buckets_for(rows, bucket_rows))
    return {name: counts[name] for name in ("read", "inserted", "updated")}


def merge_into(spark: SparkSession, table: str, batch: DataFrame, keys: Sequence[str],
               part_col: str | None = None, replaced: DataFrame | None = None) -> dict:
    """Replace the target rows whose key the batch holds and add the rest; keys compare null-safely.

    With ``part_col`` the table is partitioned by it, and it must never change for a key
    (such as the day an order was created): only the partitions the batch touches are read,
    merged and rewritten, so a nightly batch costs its own days, not the whole table. The
    touched partition values (bounded by the calendar or the bucket count) are the only list
    brought to the driver. Without it the whole table is rewritten. The batch is computed
    once, and the merged rows are staged too, because a table cannot be overwritten by a plan
    that reads it. ``replaced`` lists further keys, with their ``part_col``, whose target rows go
    although the batch has none for them. Returns counts of batch rows inserted (new keys) and
    updated, and by how many rows the table has grown, so that no one need count it again.
    """
    if not exists(spark, table):
        create(spark, table, batch, part_col)
        n = spark.table(table).count()
        return {"read": n, "inserted": n, "updated": 0, "grown": n}
    table = behind(spark, table)
    part = [part_col] if part_col else []
    gone = nullcontext() if replaced is None else staged(spark, table, replaced.select(*keys, *part).distinct())
    with staged(spark, table, batch) as rows, gone as cleared:
        counted = rows.groupBy(*part).count().collect()
        read = sum(r["count"] for r in counted)
        if read == 0 and (cleared is None or cleared.isEmpty()):
            return {"read": 0, "inserted": 0, "updated": 0, "grown": 0}
        current, parts = spark.table(table), []
        if part_col:
            touched = {r[0] for r in counted}
            if cleared is not None:
                touched |= {r[0] for r in cleared.select(part_col).distinct().collect()}
            parts = [p for p in touched if p is not None]
            among = F.col(part_col).isin(parts) if parts else F.lit(False)
            if None in touched:
                among = among | F.col(part_col).isNull()
            current = current.filter(among)
        before = current.count()
        if cleared is not None:
            # Keys of the batch are left to the merge, which counts them as updated.
            cleared = without_keys(cleared, rows, keys)
            current = without_keys(current, cleared, keys)
        with staged(spark, table, merge_by_key(current, rows.select(*current.columns), keys)) as merged:
            after = merged.agg(F.count("*").alias("rows"), F.count_if("is_new").alias("inserted")).first()
            result = _aligned(spark, table, merged)
            if part_col:
                replace_partitions(spark, table, result, part_col, parts)
            else:
                result.write.insertInto(table, overwrite=True)
    return {"read": read, "inserted": after.inserted, "updated": read - after.inserted, "grown": after.rows - before}


def replace_snapshot(spark: SparkSession, table: str, rows: DataFrame, location_root: str) -> str:
    """Write ``rows`` as a new snapshot location, then point ``table`` at it; returns the location."""
    location = f"{location_root.rstrip('/')}/{table.replace('.', '/')}/snapshot-{uuid.uuid4().hex[:12]}"
    rows.write.format("parquet").save(location)
    if exists(spark, table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    return location
