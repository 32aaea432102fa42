"""Table statistics against DuckDB SQL; compaction keeps rows and reduces files."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart.plans import upkeep
from salesmart.session import run_database
from salesmart.sources import replica
from salesmart.sources.versions import publish
from tests.oracle import assert_matches, rows_of_spark

PLANS = Path(upkeep.__file__).parent


@pytest.mark.parametrize("name", ["table_statistics", "table_compaction"])
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_sql(spark, request, name, scale):
    folder = request.getfixturevalue(scale)
    sql = (PLANS / f"{name}.sql").read_text()
    assert assert_matches(getattr(upkeep, name)(spark, folder), folder, sql) > 0


def test_compaction_reduces_files_and_keeps_rows(spark, sf01):
    db = run_database(spark, "t")
    table = f"{db}.lines"
    rows = spark.read.parquet(f"{sf01}/order_lines.parquet").withColumn("created_date", F.to_date("created_at"))
    rows.repartition(16).write.partitionBy("created_date").saveAsTable(table)
    before = rows_of_spark(spark.table(table))
    counts = upkeep.compact_table(spark, table)
    assert counts["files_after"] < counts["files_before"]
    assert rows_of_spark(spark.table(table).select(*spark.table(table).columns)) == before


def test_statistics_continue_past_a_failing_table(spark, sf01):
    db = run_database(spark, "t")
    tables = dict(zip(["shop_orders"], upkeep.register_extracts(spark, sf01, db, ["shop_orders"])))
    tables["missing"] = f"{db}.no_such_table"
    stats, failures = upkeep.refresh_statistics(spark, tables)
    assert [f[0] for f in failures] == ["missing"]
    assert stats.select("table").distinct().collect()[0].table == "shop_orders"
    planner = spark.sql(f"DESCRIBE EXTENDED {db}.shop_orders money").collect()
    assert any(r.info_name == "distinct_count" and r.info_value not in (None, "NULL") for r in planner)


def test_compaction_switches_all_days_at_once(spark, monkeypatch):
    table = f"{run_database(spark, 't')}.lines"
    days = [dt.date(2026, 6, 1 + i % 9) for i in range(900)]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id long, created_date date")
    publish(spark, table, lambda version: rows.repartition(8).write.partitionBy("created_date").saveAsTable(version))
    old, seen, reader = set(spark.table(table).inputFiles()), [], spark.table(table)
    write = upkeep.publish

    def watched(spark, name, new_version):
        def then_look(version):
            new_version(version)
            seen.append(set(spark.table(name).inputFiles()))
        return write(spark, name, then_look)

    monkeypatch.setattr(upkeep, "publish", watched)
    upkeep.compact_table(spark, table)
    # With the new files written but not yet current, readers see the old ones only; afterwards the new ones only.
    now = set(spark.table(table).inputFiles())
    assert seen == [old] and not old & now and len(now) < len(old)
    # One who began before the switch can finish, and later day replacements reach the current version.
    assert sorted(r.id for r in reader.collect()) == list(range(900))
    day = dt.date(2026, 6, 1)
    replaced = spark.createDataFrame([(-1, day)], "id long, created_date date")
    replica.replace_partitions(spark, table, replaced, "created_date", [day, dt.date(2026, 6, 2)])
    assert sorted(r.id for r in spark.table(table).collect()) == [-1] + [i for i in range(900) if i % 9 > 1]
    upkeep.compact_table(spark, table)
    assert spark.table(table).count() == 701


def test_day_statistics_read_changed_days_only_and_equal_a_full_scan(spark, odd):
    table = f"{run_database(spark, 't')}.visits"
    rows = spark.read.parquet(f"{odd}/visit_items.parquet").withColumn("created_date", F.to_date("created_at"))
    replica.create(spark, table, rows, "created_date")
    upkeep.refresh_day_statistics(spark, table)
    first, second, gone, *_ = [r[0] for r in rows.select("created_date").distinct().orderBy("created_date").collect()]
    changed = rows.filter(F.col("created_date") == first).withColumn("content", F.lit("\uFFFD changed"))
    replica.replace_partitions(spark, table, changed, "created_date", [first, gone])
    # A day that changed without being named shows that no other day is read.
    replica.replace_partitions(spark, table, rows.filter(F.col("created_date") == second).withColumn("id", F.lit(-5).cast("long")),
                               "created_date", [second])
    stale = {r.column: r for r in upkeep.refresh_day_statistics(spark, table, [first, gone]).collect()}
    assert stale["content"].max == "\uFFFD changed" and stale["id"].min != "-5"
    found = {r.column: r for r in upkeep.refresh_day_statistics(spark, table, [second]).collect()}
    whole = {r.column: r for r in upkeep.ops.column_statistics(spark.table(table).drop("created_date"), "visits").collect()}
    assert set(found) == set(whole)
    for name, row in whole.items():
        assert tuple(found[name][:4]) == tuple(row[:4]) and (found[name].min, found[name].max) == (row.min, row.max)
        assert found[name].distinct == pytest.approx(row.distinct, rel=0.03)


def test_replica_statistics_cover_every_day_replica(spark, sf001):
    db = run_database(spark, "t")
    found = upkeep.replica_statistics(spark, sf001, database=db).collect()
    assert {r.table: r.rows for r in found} == {name: spark.table(f"{db}.{name}").count() for name in upkeep.DAY_SPECS}
