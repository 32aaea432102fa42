"""Warehouse jobs: build the order fact and customer dimension for a window and merge them in."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import ts_lit
from salesmart.operators import warehouse as ops
from salesmart.operators.changefeed import latest_of
from salesmart.operators.merge import key_set, null_safe, split_by_high_water_mark
from salesmart.session import run_database, run_folder
from salesmart.sources import replica
from salesmart.sources.tables import Tables

D = dt.datetime
FACT_WINDOW = (D(2026, 6, 1), D(2026, 7, 1))
DIMENSION_WINDOW = (D(2026, 6, 1), D(2026, 7, 1))
# Windows of the merge demonstration: an earlier load already in the warehouse, then the nightly batch.
FACT_TARGET_WINDOW = (D(2026, 5, 1), D(2026, 6, 30))
DIMENSION_TARGET_WINDOW = (D(2026, 1, 1), D(2026, 6, 29))
BATCH_WINDOW = (D(2026, 6, 29), D(2026, 7, 1))


FACT_ORDER_COLUMNS = ("store_id", "dc_id", "site_id", "serviceman_id", "delivery_receipt_id", "status",
                      "settlement_time", "delivery_time", "receive_time", "created_at")
FACT_LINE_COLUMNS = ("parent_id", "product_id", "un", "quantity", "real_ud_quantity", "unit_price", "real_unit_price",
                     "unit_cost", "deposit", "sorter", "sort_time")
DIMENSION_ORDER_COLUMNS = ("store_id", "serviceman_id", "settlement_time", "status", "created_at", "dc_id")


def _between(c: str, start: dt.datetime, end: dt.datetime):
    return F.col(c).between(ts_lit(start), ts_lit(end))


def _fact_of(t: Tables, orders: DataFrame) -> DataFrame:
    """The fact of some orders (current state), collapsing only their lines."""
    line_ids = t.order_lines.select("id", "parent_id").join(orders.select(F.col("id").alias("parent_id")), "parent_id",
                                                            "left_semi")
    lines = latest_of(t.order_lines, line_ids, columns=FACT_LINE_COLUMNS)
    return ops.order_fact(orders, lines, t.delivery_receipts, t.order_returns, t.products)


def build_order_fact(t: Tables, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The fact of a window, collapsing only orders with a version settled in it and their lines."""
    wanted = t.shop_orders.filter(_between("settlement_time", start, end)).select("id")
    orders = latest_of(t.shop_orders, wanted, columns=FACT_ORDER_COLUMNS)
    return _fact_of(t, orders.filter(_between("settlement_time", start, end)))


def build_customer_dimension(t: Tables, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The dimension of a window, collapsing only customers changed in it and orders that may be theirs."""
    stores = latest_of(t.stores, t.stores.filter(_between("updated_at", start, end)).select("id"))
    changed = stores.filter(_between("updated_at", start, end)).select(F.col("id").alias("store_id"))
    order_ids = t.shop_orders.select("id", "store_id").join(changed, "store_id", "left_semi")
    orders = latest_of(t.shop_orders, order_ids, columns=DIMENSION_ORDER_COLUMNS)
    return ops.customer_dimension(stores, orders, t.branches, start, end)


def order_fact_build(spark: SparkSession, folder: str, start: dt.datetime = FACT_WINDOW[0],
                     end: dt.datetime = FACT_WINDOW[1]) -> DataFrame:
    """The 41-column order fact for orders settled in a closed window."""
    return build_order_fact(Tables(spark, folder), start, end)


def customer_dimension_refresh(spark: SparkSession, folder: str, start: dt.datetime = DIMENSION_WINDOW[0],
                               end: dt.datetime = DIMENSION_WINDOW[1]) -> DataFrame:
    """Customer dimension rows of the customers changed in a closed window."""
    return build_customer_dimension(Tables(spark, folder), start, end).select(*ops.DIMENSION_COLUMNS)


MODELS = ("order_fact", "customer_dimension")
# The warehouse fact is partitioned by the day its order was created, which never changes
# for a fact key, so a nightly merge rewrites only the days its batch touches.
FACT_PART = "orders_created_date"
REPORT_SCHEMA = ("model string, window_start timestamp_ntz, window_end timestamp_ntz, status string, "
                 "read bigint, inserted bigint, updated bigint, target_rows bigint")
COUNTS_SCHEMA = ("model string, window_start timestamp_ntz, window_end timestamp_ntz, read bigint, inserted bigint, "
                 "updated bigint")
# The column whose time decides the windows a row of a model belongs to.
WINDOW_COLUMN = {"order_fact": "settlement_time", "customer_dimension": "store_updated_time"}


def _build(t: Tables, model: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    if model == "order_fact":
        return build_order_fact(t, start, end)
    return build_customer_dimension(t, start, end).select(*ops.DIMENSION_COLUMNS)


def _merge(spark: SparkSession, database: str, model: str, batch: DataFrame, start: dt.datetime, end: dt.datetime) -> dict:
    """Merge the batch of a window into the model's warehouse table (created if missing); returns the counts.

    They are also added to ``merge_counts`` beside the table.
    """
    table = f"{database}.{model}"
    if model == "order_fact":
        rows = batch.withColumn(FACT_PART, F.to_date("orders_created_time"))
        counts = replica.merge_into(spark, table, rows, ops.FACT_KEY, FACT_PART)
    else:
        counts = replica.upsert(spark, table, batch, "store_id")
    spark.createDataFrame([(model, start, end, counts["read"], counts["inserted"], counts["updated"])], COUNTS_SCHEMA).write \
        .mode("append").saveAsTable(f"{database}.merge_counts")
    return counts


def _prepared(spark: SparkSession, folder: str, model: str, start: dt.datetime, end: dt.datetime,
              recent: dt.datetime) -> Callable[[dt.datetime, dt.datetime], DataFrame]:
    """Build a model once for ``[start, end]`` and store it; returns its rows for any window inside.

    Rows from ``recent`` on are also stored by day, so that the window of a night reads its own days
    only. They are dealt out in a step of their own, to keep the sort by day out of the build's tasks.
    """
    path, by_day, timed = run_folder(spark, model), run_folder(spark, f"{model}-days"), WINDOW_COLUMN[model]
    rows = _build(Tables(spark, folder), model, start, end)
    rows.write.parquet(path)
    whole = spark.read.schema(rows.schema).parquet(path)
    late = whole.filter(_between(timed, recent, end)).withColumn("stored_day", F.to_date(timed))
    late.write.partitionBy("stored_day").parquet(by_day)
    days = spark.read.schema(late.schema).parquet(by_day)

    def window(lo: dt.datetime, hi: dt.datetime) -> DataFrame:
        if lo < recent:
            return whole.filter(_between(timed, lo, hi))
        return days.filter(F.col("stored_day").between(lo.date(), hi.date()) & _between(timed, lo, hi)).drop("stored_day")

    return window


def _load_first(spark: SparkSession, t: Tables, database: str, model: str, start: dt.datetime, end: dt.datetime) -> None:
    """First load of a model that the warehouse lacks."""
    if not replica.exists(spark, f"{database}.{model}"):
        _merge(spark, database, model, _build(t, model, start, end), start, end)


def order_fact_merge(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The warehouse fact after merging a nightly batch on (order, product, return), null-safely.

    The table ``order_fact`` of the database keeps all columns; the result marks keys that it
    lacked before. A missing fact is first loaded with the windows before the batch.
    """
    db, t = database or run_database(spark, "warehouse"), Tables(spark, folder)
    _load_first(spark, t, db, "order_fact", *FACT_TARGET_WINDOW)
    path = run_folder(spark, "known-keys")
    keys = key_set(spark.table(f"{db}.order_fact"), ops.FACT_KEY, "__t_", "__known")
    keys.write.parquet(path)
    _merge(spark, db, "order_fact", _build(t, "order_fact", *BATCH_WINDOW), *BATCH_WINDOW)
    known = spark.read.schema(keys.schema).parquet(path)
    merged = spark.table(f"{db}.order_fact")
    return merged.join(known, null_safe(merged, known, ops.FACT_KEY, "__t_"), "left").select(
        "order_id", "product_id", "order_return_id", "composite_id", "settlement_time", "unit_price", "ud_quantity",
        "return_ud_quantity", "orders_updated_time", F.col("__known").isNull().alias("is_new"))


def customer_dimension_merge(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The warehouse dimension after upserting a nightly batch on store_id; batch rows win.

    The table ``customer_dimension`` of the database keeps all columns; the result marks the
    customers above the greatest id that it held before. A missing dimension is first loaded
    with the windows before the batch.
    """
    db, t = database or run_database(spark, "warehouse"), Tables(spark, folder)
    _load_first(spark, t, db, "customer_dimension", *DIMENSION_TARGET_WINDOW)
    merged = spark.table(f"{db}.customer_dimension")
    before = spark.createDataFrame(merged.agg(F.max("store_id").alias("store_id")).collect(), "store_id long")
    _merge(spark, db, "customer_dimension", _build(t, "customer_dimension", *BATCH_WINDOW), *BATCH_WINDOW)
    return split_by_high_water_mark(spark.table(f"{db}.customer_dimension"), before, "store_id").select(
        "store_id", "serviceman_id", "last_order_time", "store_updated_time", "distance_km", "is_new")


def load_warehouse(spark: SparkSession, folder: str, database: str, start: dt.datetime, end: dt.datetime,
                   models=MODELS, create_missing: bool = False) -> DataFrame:
    """Build each model for ``[start, end]``, check its target exists, merge it in, and report counts.

    A missing target is skipped and reported unless ``create_missing``. The fact merges on
    (order, product, return) null-safely, rewriting only the order-creation days its batch
    touches; the dimension upserts on store_id.
    """
    t = Tables(spark, folder)
    report = []
    for model in models:
        table = f"{database}.{model}"
        if not replica.exists(spark, table) and not create_missing:
            report.append((model, start, end, "skipped: target missing", None, None, None, None))
            continue
        try:
            counts = _merge(spark, database, model, _build(t, model, start, end), start, end)
            total = spark.table(table).count()
            report.append((model, start, end, "succeeded", counts["read"], counts["inserted"], counts["updated"],
                           total))
        except Exception as exc:  # a failing model is reported and the others still load
            report.append((model, start, end, f"failed: {exc}", None, None, None, None))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def warehouse_load_run(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load the nightly batch window into the warehouse and report it; missing tables first get the earlier windows."""
    db = database or run_database(spark, "warehouse")
    report = None
    for model, window in (("customer_dimension", DIMENSION_TARGET_WINDOW), ("order_fact", FACT_TARGET_WINDOW)):
        if not replica.exists(spark, f"{db}.{model}"):
            first = load_warehouse(spark, folder, db, *window, models=(model,), create_missing=True)
            first = first.withColumn("phase", F.lit("initial"))
            report = first if report is None else report.unionByName(first)
    nightly = load_warehouse(spark, folder, db, *BATCH_WINDOW).withColumn("phase", F.lit("nightly"))
    return nightly if report is None else report.unionByName(nightly)


AUDIT_RUNS = tuple(D(2026, 6, 25) + dt.timedelta(days=i) for i in range(7))
AUDIT_SCHEMA = ("model string, run_at timestamp_ntz, rows_read bigint, inserted bigint, updated bigint, "
                "target_rows bigint")


def warehouse_merge_audit(spark: SparkSession, folder: str, runs: Sequence[dt.datetime] = AUDIT_RUNS,
                          span: dt.timedelta = dt.timedelta(days=2), database: str | None = None) -> DataFrame:
    """Replay nightly merges, each over the days before its run, and report what each did to its table.

    A warehouse without the tables first gets what was loaded up to the day before the first run.
    Each model is built once; the batches are its rows of each window. The figures are added to the
    table ``merge_audit`` of the database.
    """
    db = database or run_database(spark, "warehouse")
    starts = {"order_fact": FACT_TARGET_WINDOW[0], "customer_dimension": DIMENSION_TARGET_WINDOW[0]}
    audit = []
    for model, start in starts.items():
        rows, loaded = _prepared(spark, folder, model, start, runs[-1], runs[0] - span), runs[0] - dt.timedelta(days=1)
        if replica.exists(spark, f"{db}.{model}"):
            size = spark.table(f"{db}.{model}").count()
        else:
            size = _merge(spark, db, model, rows(start, loaded), start, loaded)["read"]
        for run in runs:
            c = _merge(spark, db, model, rows(run - span, run), run - span, run)
            # An upsert doesn't tell how the table has grown: it may also have split buckets.
            size = size + c["grown"] if "grown" in c else spark.table(f"{db}.{model}").count()
            audit.append((model, run, c["read"], c["inserted"], c["updated"], size))
    found = spark.createDataFrame(audit, AUDIT_SCHEMA)
    found.write.mode("append").saveAsTable(f"{db}.merge_audit")
    return found


def late_return_fact_repair(spark: SparkSession, folder: str, start: dt.datetime = FACT_WINDOW[0],
                            end: dt.datetime = FACT_WINDOW[1], database: str | None = None) -> DataFrame:
    """Rebuild the fact of orders whose returns changed in ``[start, end]``, however long ago they were settled.

    Nightly loads pick orders by settlement time, so returns that finish later are missing from
    the warehouse. All fact rows of the affected orders are replaced, on the order-creation days
    they lie on; other orders keep theirs. Without ``database`` the rebuilt rows go to a
    database of their own.
    """
    db = database or run_database(spark, "warehouse")
    t = Tables(spark, folder)
    returned = t.order_returns.filter(_between("updated_at", start, end)).select(F.col("order_id").alias("id"))
    orders = latest_of(t.shop_orders, returned, columns=FACT_ORDER_COLUMNS)
    orders = orders.filter(F.col("settlement_time") <= ts_lit(end))
    path, rows = run_folder(spark, "order-fact-repair"), _fact_of(t, orders)
    rows.write.parquet(path)
    fact = spark.read.schema(rows.schema).parquet(path)
    # Orders that yield no row any more lose the rows they had.
    affected = orders.select(F.col("id").alias("order_id"), F.to_date("created_at").alias(FACT_PART))
    replica.merge_into(spark, f"{db}.order_fact", fact.withColumn(FACT_PART, F.to_date("orders_created_time")),
                       ["order_id"], FACT_PART, replaced=affected)
    return fact.select("order_id", "product_id", "order_return_id", "composite_id", "settlement_time",
                       "return_settlement_time", "return_reason", "ud_quantity", "return_ud_quantity")
