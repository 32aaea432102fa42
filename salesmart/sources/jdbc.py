"""JDBC sources and sinks for the operational MySQL source and the PostgreSQL warehouse.

Reads split by creation day: one predicate (and so one task) per changed day, so the
source sees a bounded number of parallel range scans. The keyed upsert writes the batch
to a staging table in parallel and then issues one set-based merge statement, whose text
is generated here for MySQL and PostgreSQL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table_or_query: str, properties: Mapping[str, str],
              fetch_size: int = 10_000, timeout_s: int = 60) -> DataFrame:
    """Read a table, or a query when the text starts with SELECT."""
    r = (spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
         .option("queryTimeout", timeout_s).option("preferTimestampNTZ", True))
    for k, v in properties.items():
        r = r.option(k, v)
    key = "query" if table_or_query.lstrip().lower().startswith("select") else "dbtable"
    return r.option(key, table_or_query).load()


def day_predicates(ts_col: str, days: Sequence[dt.date], extra: str | None = None) -> list[str]:
    """One half-open range predicate per day, so each day is read by its own task."""
    out = []
    for d in days:
        nxt = d + dt.timedelta(days=1)
        cond = f"{ts_col} >= '{d.isoformat()} 00:00:00' AND {ts_col} < '{nxt.isoformat()} 00:00:00'"
        out.append(f"({cond}) AND ({extra})" if extra else cond)
    return out


def jdbc_scan_days(spark: SparkSession, url: str, table: str, ts_col: str, days: Sequence[dt.date],
                   properties: Mapping[str, str], extra: str | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read the rows of the listed creation days, one partition per day."""
    props = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **properties}
    return spark.read.jdbc(url, table, predicates=day_predicates(ts_col, days, extra), properties=props)


def upsert_statement(dialect: str, target: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> str:
    """Set-based upsert of every non-key column from a staging table."""
    cols = ", ".join(columns)
    rest = [c for c in columns if c not in keys]
    if dialect == "mysql":
        sets = ", ".join(f"{c} = VALUES({c})" for c in rest) or ", ".join(f"{k} = {k}" for k in keys)
        return f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} ON DUPLICATE KEY UPDATE {sets}"
    if dialect == "postgresql":
        action = ("DO UPDATE SET " + ", ".join(f"{c} = EXCLUDED.{c}" for c in rest)) if rest else "DO NOTHING"
        return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
                f"ON CONFLICT ({', '.join(keys)}) {action}")
    raise ValueError(f"unknown dialect {dialect}")


def write_staging(df: DataFrame, url: str, staging: str, properties: Mapping[str, str], batch_size: int = 10_000,
                  parallelism: int = 8) -> None:
    """Write a batch to a staging table in parallel, bounded to protect the database."""
    (df.coalesce(parallelism).write.format("jdbc").option("url", url).option("dbtable", staging)
     .option("batchsize", batch_size).option("truncate", True).options(**properties).mode("overwrite").save())
