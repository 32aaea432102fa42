"""Streaming jobs: final state against DuckDB SQL, out-of-order arrival, replay and restart."""

import shutil
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from salesmart.operators.replication import DAY_SPECS
from salesmart.plans.common import RUN_TIME
from salesmart.plans.replication import changed_days
from salesmart.session import run_database
from salesmart.streaming import jobs
from salesmart.streaming.merge import MergeSink
from salesmart.streaming.sink import EpochSink, current, run_update_stream, table_stream
from salesmart.sources.tables import SCHEMAS
from tests.oracle import assert_matches, rows_of_spark

HERE = Path(jobs.__file__).parent


@pytest.mark.parametrize("name", ["order_state_stream", "visit_count_stream", "log_error_stream", "reload_plan_stream"])
def test_matches_sql(spark, sf01, name):
    sql = (HERE / f"{name}.sql").read_text()
    assert assert_matches(getattr(jobs, name)(spark, sf01), sf01, sql) > 0


def test_reload_plan_resumes_and_agrees_with_searching_the_tables(spark, odd, tmp_path):
    db, landing, checkpoint = run_database(spark, "t"), tmp_path / "landing", str(tmp_path / "checkpoint")
    landing.mkdir()
    for name in DAY_SPECS:
        spark.read.parquet(f"{odd}/{name}.parquet").filter("id % 3 > 0").write.parquet(f"{landing}/{name}-1.parquet")
    jobs.reload_plan_stream(spark, str(landing), db, checkpoint, files_per_trigger=1)
    # The rest arrives after a stop, with rows that came before.
    for name in DAY_SPECS:
        spark.read.parquet(f"{odd}/{name}.parquet").filter("id % 3 < 2").write.parquet(f"{landing}/{name}-2.parquet")
    plan = jobs.reload_plan_stream(spark, str(landing), db, checkpoint, files_per_trigger=2)
    assert_matches(plan, odd, (HERE / "reload_plan_stream.sql").read_text())
    tonight = {(r.table, r.day) for r in plan.filter(F.col("run_at") == F.lit(RUN_TIME)).collect()}
    assert tonight == {(r.table, r.day) for r in changed_days(spark, odd).collect()}


def test_a_replayed_batch_leaves_a_merged_table_as_it_is(spark):
    table = f"{run_database(spark, 't')}.readings"
    sink = MergeSink(table, ("month", "id"), {"low": F.min, "high": F.max}, "month")
    batches = [spark.createDataFrame(rows, "month int, id int, low int, high int")
               for rows in ([(1, 1, 5, 5), (1, 1, 3, 3), (2, 1, 1, 1)], [(1, 1, 4, 4), (1, 2, 9, 9)], [])]
    for epoch in (0, 1, 0, 1, 2, 2):
        sink(batches[epoch], epoch)
        spark.catalog.refreshTable(table)
    assert rows_of_spark(spark.table(table).select("month", "id", "low", "high")) == [(1, 1, 3, 5), (1, 2, 9, 9), (2, 1, 1, 1)]


@pytest.fixture
def landing(sf01):
    """A landing folder with the order feed split into files, newest versions landing first."""
    d = Path(tempfile.mkdtemp(prefix="landing-"))
    con = duckdb.connect()
    src = f"{sf01}/shop_orders.parquet"
    parts = ["updated_at >= TIMESTAMP '2026-06-15'",
             "updated_at >= TIMESTAMP '2026-04-01' AND updated_at < TIMESTAMP '2026-06-15'",
             "updated_at < TIMESTAMP '2026-04-01'"]
    for i, cond in enumerate(parts):
        con.execute(f"COPY (SELECT * FROM '{src}' WHERE {cond}) TO '{d}/shop_orders-{i}.parquet' (FORMAT parquet)")
    yield d
    shutil.rmtree(d)


def test_late_old_versions_never_win_and_restart_resumes(spark, sf01, landing, tmp_path):
    sql = (HERE / "order_state_stream.sql").read_text()
    root, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    staged = tmp_path / "stage"
    staged.mkdir()
    # First run sees only the newest file; the older files land after a stop.
    shutil.copy(landing / "shop_orders-0.parquet", staged)
    src = table_stream(spark, str(staged), "shop_orders", SCHEMAS["shop_orders"], files_per_trigger=1)
    run_update_stream(jobs.order_state(src), root, cp).awaitTermination()
    first_epochs = {p.name for p in Path(root).iterdir()}
    for f in ("shop_orders-1.parquet", "shop_orders-2.parquet"):
        shutil.copy(landing / f, staged)
    src = table_stream(spark, str(staged), "shop_orders", SCHEMAS["shop_orders"], files_per_trigger=1)
    run_update_stream(jobs.order_state(src), root, cp).awaitTermination()
    epochs = {p.name for p in Path(root).iterdir()}
    assert first_epochs < epochs and len(epochs) == 3
    got = current(spark, root, ["id"]).select("id", "store_id", "status", "settlement_time", "receive_time",
                                              "updated_at")
    assert_matches(got, sf01, sql)
    # Replaying a committed batch rewrites its epoch with the same rows.
    before = rows_of_spark(got)
    batch = spark.read.parquet(f"{root}/epoch=000000000001")
    EpochSink(root)(spark.createDataFrame(batch.collect(), batch.schema), 1)
    assert rows_of_spark(current(spark, root, ["id"]).select(*got.columns)) == before


def test_a_stream_reads_files_and_folders_of_part_files(spark, tmp_path):
    spark.range(10).coalesce(1).write.parquet(f"{tmp_path}/things.parquet")
    spark.range(10, 30).repartition(3).write.parquet(f"{tmp_path}/things-2.parquet")
    spark.range(5).write.parquet(f"{tmp_path}/others.parquet")
    stream = table_stream(spark, str(tmp_path), "things", "id long")
    query = run_update_stream(stream.groupBy("id").count(), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 30
