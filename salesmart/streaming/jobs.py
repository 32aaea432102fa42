"""Streaming jobs over change feeds landing as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import repair_zero_datetime, trim_spaces
from salesmart.operators.joblogs import LINE_PATTERN
from salesmart.operators.replication import DAY_SPECS, reloads
from salesmart.session import run_database, run_folder
from salesmart.sources.tables import SCHEMAS
from salesmart.streaming.merge import MergeSink
from salesmart.streaming.sink import current, run_update_stream, table_stream

ORDER_STATE_COLUMNS = ["store_id", "status", "settlement_time", "receive_time"]


def order_state(orders: DataFrame) -> DataFrame:
    """Streaming current state per order: the version with the greatest updated_at seen so far.

    State holds one struct per order; a version arriving late with an older updated_at loses
    the comparison and never overwrites a newer one.
    """
    latest = F.max(F.struct("updated_at", *[F.col(c) for c in ORDER_STATE_COLUMNS])).alias("s")
    return orders.groupBy("id").agg(latest).select(
        "id", "s.store_id", "s.status", "s.settlement_time", repair_zero_datetime("s.receive_time").alias("receive_time"),
        "s.updated_at")


def visit_counts(visits: DataFrame) -> DataFrame:
    """Streaming distinct visit ids per visitor and day; any repeat of an id, however late, counts once.

    The deduplication state has no watermark on purpose: late rows of any age must count.
    """
    seen = (visits.filter(F.col("visit_time").isNotNull())
            .select("visitor", F.to_date("visit_time").alias("day"), "id")
            .dropDuplicates(["visitor", "day", "id"]))
    return seen.groupBy("visitor", "day").agg(F.count("*").alias("visits"))


def log_levels(logs: DataFrame) -> DataFrame:
    """Streaming count of all lines, ERROR lines and WARNING lines per job run."""
    text = trim_spaces("line")
    level = F.when(text.rlike(LINE_PATTERN), F.regexp_extract(text, LINE_PATTERN, 3))
    return logs.groupBy("run_id").agg(F.max("job").alias("job"), F.count("*").alias("lines"),
                                      F.count_if(level == "ERROR").alias("errors"),
                                      F.count_if(level == "WARNING").alias("warnings"))


def _run(spark: SparkSession, agg: DataFrame, label: str, keys: list[str], root: str | None,
         checkpoint: str | None) -> DataFrame:
    base = run_folder(spark, label)
    q = run_update_stream(agg, root or f"{base}/out", checkpoint or f"{base}/checkpoint")
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return current(spark, root or f"{base}/out", keys)


def order_state_stream(spark: SparkSession, folder: str, root: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Drain the order change feed into the current-state table and return it."""
    src = table_stream(spark, folder, "shop_orders", SCHEMAS["shop_orders"])
    out = _run(spark, order_state(src), "order_state", ["id"], root, checkpoint)
    return out.select("id", "store_id", "status", "settlement_time", "receive_time", "updated_at")


def visit_count_stream(spark: SparkSession, folder: str, root: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Drain the visit feed into daily visit counts per rep and return them."""
    src = table_stream(spark, folder, "visit_items", SCHEMAS["visit_items"])
    return _run(spark, visit_counts(src), "visit_counts", ["visitor", "day"], root, checkpoint) \
        .select("visitor", "day", "visits")


def log_error_stream(spark: SparkSession, folder: str, root: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Drain captured job output into per-run line, error and warning counts and return them."""
    src = table_stream(spark, folder, "job_logs", SCHEMAS["job_logs"])
    return _run(spark, log_levels(src), "log_levels", ["run_id"], root, checkpoint) \
        .select("run_id", "job", "lines", "errors", "warnings")


def reload_plan_stream(spark: SparkSession, folder: str, database: str | None = None,
                       checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Drain the change feeds into the plan of days that each nightly replication run has to reload.

    The plan (``reload_plan`` of the database) has a row per table, run and creation day with the
    first and last change that asks for the reload. It is as long as the calendar, not as the
    feeds, and a run reads its own month only. Without ``database`` it starts empty.
    """
    changes = None
    for name, spec in DAY_SPECS.items():
        rows = reloads(table_stream(spark, folder, name, SCHEMAS[name], files_per_trigger), spec.floor).select(
            F.lit(name).alias("table"), "run_at", "day", F.col("updated_at").alias("first_change"),
            F.col("updated_at").alias("last_change"), F.trunc("run_at", "month").alias("run_month"))
        changes = rows if changes is None else changes.unionByName(rows)
    plan = f"{database or run_database(spark, 'plan')}.reload_plan"
    sink = MergeSink(plan, ("table", "run_at", "day", "run_month"), {"first_change": F.min, "last_change": F.max}, "run_month")
    query = (changes.writeStream.foreachBatch(sink).trigger(availableNow=True)
             .option("checkpointLocation", checkpoint or f"{run_folder(spark, 'reload_plan')}/checkpoint").start())
    query.awaitTermination()
    return spark.table(plan).select("table", "run_at", "day", "first_change", "last_change")
