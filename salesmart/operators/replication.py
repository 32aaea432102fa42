"""Nightly replication rules as pure DataFrame functions.

A run at time ``T`` looks at the change window ``[T - interval, T]`` (closed at both ends).
Day-replicated tables reload every creation day that holds a row updated in the window;
large tables only consider rows created on or after a look-back floor. Keyed tables upsert
the rows updated in the window; full-refresh tables take the whole snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window as Days
from pyspark.sql import functions as F

from salesmart.functions.columns import repair_zero_datetime, ts_lit
from salesmart.operators.changefeed import latest_of, latest_per_key

# Order statuses kept in the order-header replica.
LIVE_ORDER_STATUSES = ["CONFIRMED", "DELIVERED", "DONE", "RECEIVED"]
LOOKBACK_DAYS = 45
DAY_COL = "created_date"


@dataclass(frozen=True)
class Window:
    """The change window of a run at ``t``: ``[t - interval, t]``, and the look-back floor."""
    t: dt.datetime
    interval_days: int = 1
    lookback_days: int = LOOKBACK_DAYS

    @property
    def start(self) -> dt.datetime:
        return self.t - dt.timedelta(days=self.interval_days)

    @property
    def floor(self) -> dt.datetime:
        return self.t - dt.timedelta(days=self.lookback_days)


@dataclass(frozen=True)
class DaySpec:
    """How one day-replicated table is reloaded."""
    table: str
    floor: bool = True
    keep: Callable[[], Column] | None = None
    transform: Callable[[DataFrame], DataFrame] | None = None


def _live_orders() -> Column:
    return F.col("status").isin(LIVE_ORDER_STATUSES)


def _repair_receive_time(df: DataFrame) -> DataFrame:
    return df.withColumn("receive_time", repair_zero_datetime("receive_time"))


DAY_SPECS = {
    "shop_orders": DaySpec("shop_orders", True, _live_orders, _repair_receive_time),
    "order_lines": DaySpec("order_lines", True),
    "order_returns": DaySpec("order_returns", True),
    "delivery_receipts": DaySpec("delivery_receipts", True),
    "visit_items": DaySpec("visit_items", False),
    "followups": DaySpec("followups", False),
}

UPSERT_TABLES = ("stores", "branches", "products")
FULL_TABLES = ("employees",)


@dataclass(frozen=True)
class RunPlan:
    days: dict[str, DaySpec] = field(default_factory=lambda: dict(DAY_SPECS))
    upserts: tuple[str, ...] = UPSERT_TABLES
    full: tuple[str, ...] = FULL_TABLES


def updated_in(w: Window) -> Column:
    return F.col("updated_at").between(ts_lit(w.start), ts_lit(w.t))


def changed_days(src: DataFrame, w: Window, floor: bool = True) -> DataFrame:
    """Creation days holding a row updated in the window, with the number of such rows."""
    touched = src.filter(updated_in(w))
    if floor:
        touched = touched.filter(F.col("created_at").between(ts_lit(w.floor), ts_lit(w.t)))
    return touched.groupBy(F.to_date("created_at").alias("day")).agg(F.count("*").alias("rows"))


def day_rows(src: DataFrame, w: Window, spec: DaySpec, days: DataFrame | list) -> DataFrame:
    """The source state at ``t`` (latest row per id not after ``t``) on the changed days.

    ``days`` is a list of dates or a frame of them. A frame is the result of an aggregation,
    so adaptive execution measures it before choosing the join, and broadcasts it: its size
    is bounded by the number of calendar days.
    """
    known = src.filter(F.col("updated_at") <= ts_lit(w.t))
    on_day = known.withColumn(DAY_COL, F.to_date("created_at"))
    if isinstance(days, list) and not days:
        touched = on_day.filter(F.lit(False))
    elif isinstance(days, list):
        lo, hi = min(days), max(days) + dt.timedelta(days=1)
        near = on_day.filter((F.col("created_at") >= ts_lit(lo)) & (F.col("created_at") < ts_lit(hi)))
        touched = near.filter(F.col(DAY_COL).isin(days))
    else:
        touched = on_day.join(days.select(F.col("day").alias(DAY_COL)), DAY_COL, "left_semi")
    # Only ids with a version created on a changed day are collapsed; their latest version decides.
    state = latest_of(known, touched.select("id")).withColumn(DAY_COL, F.to_date("created_at"))
    order = state.columns
    if isinstance(days, list):
        state = state.filter(F.col(DAY_COL).isin(days))
    else:
        state = state.join(days.select(F.col("day").alias(DAY_COL)), DAY_COL, "left_semi").select(*order)
    if spec.keep is not None:
        state = state.filter(spec.keep())
    if spec.transform is not None:
        state = spec.transform(state)
    return state


def day_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per day the ids held before (deleted) and after (written) a reload, and those lost and added; both have day and id."""
    both = before.select("day", "id", F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select("day", "id", F.lit(0).alias("old"), F.lit(1).alias("new")))
    ids = both.groupBy("day", "id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return ids.groupBy("day").agg(
        F.sum("old").alias("deleted"), F.sum("new").alias("written"),
        F.count_if(F.col("old") > F.col("new")).alias("lost"), F.count_if(F.col("new") > F.col("old")).alias("added"))


def _midnight_from(c: Column) -> Column:
    """The first midnight not before a time."""
    day = F.to_date(c)
    return F.when(c == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1)).cast("timestamp_ntz")


def reloads(src: DataFrame, floor: bool = True, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Change rows by the runs that reload their creation day for them: day, run_at, updated_at.

    Runs take place at every midnight; an update at exactly midnight counts for that run and the
    next. With ``floor`` the row must have been created within the look-back of the run.
    """
    first = _midnight_from(F.col("updated_at"))
    one_day = F.make_dt_interval(F.lit(1))
    runs = F.when(F.col("updated_at") == first, F.array(first, first + one_day)).otherwise(F.array(first))
    rows = src.select("created_at", "updated_at", F.explode(runs).alias("run_at"))
    if floor:
        rows = rows.filter(F.col("created_at").between(F.col("run_at") - F.make_dt_interval(F.lit(lookback_days)), F.col("run_at")))
    return rows.select(F.to_date("created_at").alias("day"), "run_at", "updated_at")


def run_changes(src: DataFrame, t: dt.datetime, spec: DaySpec) -> DataFrame:
    """Rows deleted, written, lost and added per nightly run up to ``t`` and day it reloads, from an empty replica on.

    Nothing is replayed. The replica shows a version of a row from the first reload of its day
    after the update until the first one after the next update. So each version adds one to its
    day at one run and takes one away at a later run, and running sums give what a day held.
    """
    days = reloads(src, spec.floor).filter(F.col("run_at") <= ts_lit(t)).select("day", "run_at").distinct()
    # At most one entry per night, whatever the number of rows.
    runs = days.groupBy("day").agg(F.array_sort(F.collect_list("run_at")).alias("runs"))
    live = spec.keep() if spec.keep is not None else F.lit(True)
    versions = src.select("id", "updated_at", F.to_date("created_at").alias("day"), F.coalesce(live, F.lit(False)).alias("live")).distinct()
    following = F.lead("updated_at").over(Days.partitionBy("id").orderBy("updated_at"))
    shown = versions.withColumn("until", following).filter("live").join(runs, "day")

    def first_run(time: str) -> Column:
        return F.get(F.filter("runs", lambda run: run >= F.col(time)), F.lit(0))

    steps = shown.select("day", "id", F.explode(F.array(
        F.struct(first_run("updated_at").alias("run_at"), F.lit(1).alias("change")),
        F.struct(first_run("until").alias("run_at"), F.lit(-1).alias("change")))).alias("s"))
    # A version replaced by another before the next reload, or by one that is shown too, changes nothing.
    changes = steps.select("day", "id", "s.*").filter("run_at is not null").groupBy("day", "run_at", "id").agg(
        F.sum("change").alias("change")).groupBy("day", "run_at").agg(
        F.count_if(F.col("change") > 0).alias("added"), F.count_if(F.col("change") < 0).alias("lost"))
    all_runs = days.join(changes, ["day", "run_at"], "left").fillna(0, ["added", "lost"])
    held = F.sum(F.col("added") - F.col("lost")).over(Days.partitionBy("day").orderBy("run_at"))
    return all_runs.withColumn("written", held).select(
        "run_at", "day", (F.col("written") - F.col("added") + F.col("lost")).alias("deleted"), "written", "lost", "added")


def stale_days(src: DataFrame, t: dt.datetime, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Creation days whose rows changed after the last nightly run that reloaded them, for runs up to ``t``.

    A run at midnight ``R`` reloads the days of rows updated in ``[R - 1 day, R]`` and created
    in ``[R - lookback, R]``, so each row names the last run that reloaded its day for it: the
    last midnight within a day of its update, within the look-back of its creation and not
    after ``t``. Versions shrink to ids and ids to counts per day of their last change before
    the last reload of a day is compared with them.
    """
    created, updated = F.col("created_at"), F.col("updated_at")

    def after(c: Column, days: int) -> Column:
        return c + F.make_dt_interval(F.lit(days))

    def midnight(c: Column) -> Column:
        return F.to_date(c).cast("timestamp_ntz")

    run = midnight(F.least(after(updated, 1), after(created, lookback_days), ts_lit(t)))
    ids = (src.filter(updated <= ts_lit(t)).groupBy(F.to_date(created).alias("day"), "id")
           .agg(F.max(updated).alias("changed"), F.max(F.when(run >= F.greatest(created, updated), run)).alias("run")))
    # A change is later than a midnight run exactly when the first midnight not before it is.
    seen_by = F.when(F.col("changed") == midnight(F.col("changed")), F.col("changed")).otherwise(
        after(midnight(F.col("changed")), 1))
    counts = ids.groupBy("day", seen_by.alias("seen_by")).agg(F.count("*").alias("n"), F.max("run").alias("run"))
    last = F.max("run").over(Days.partitionBy("day"))
    missed = F.col("last_reload").isNull() | (F.col("seen_by") > F.col("last_reload"))
    return (counts.withColumn("last_reload", last).groupBy("day", "last_reload")
            .agg(F.sum("n").alias("ids"), F.sum(F.when(missed, F.col("n")).otherwise(F.lit(0))).alias("stale"))
            .filter(F.col("stale") > 0))


def upsert_batch(src: DataFrame, w: Window, key: str = "id") -> DataFrame:
    """The latest row per key among the rows updated in the window."""
    return latest_per_key(src.filter(updated_in(w)), key)


def role_bridge(employees: DataFrame) -> DataFrame:
    """One row per employee and distinct role id, with the employee's branch and status."""
    exploded = employees.select(F.col("id").alias("employee_id"),
                                F.explode(F.array_distinct("role_ids")).alias("role_id"), "dc_id", "status")
    return exploded.filter(F.col("role_id").isNotNull())
