"""Collapse change feeds (one row per version) into current state.

The extracts carry one row per version of an entity, exact repeats included, unordered.
The latest version per key is found with a single aggregation that is partially done on the
map side, so a key with very many versions is reduced before the shuffle. Versions of a key
with the same update time are copies of one another.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.columns import ts_lit

FIXED_SIZE = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def latest_per_key(df: DataFrame, keys: str | Sequence[str] = "id", order: str = "updated_at",
                   extra_aggs: Sequence[Column] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order``; columns and their order kept.

    ``columns`` limits the payload to the columns the caller needs. Pass it: the optimizer
    cannot prune fields inside the aggregated struct, so without it the scan reads every
    column. ``extra_aggs`` are further aggregate columns computed in the same pass.
    """
    keys = _keys(keys)
    if columns is not None:
        wanted = [*keys, order, *[c for c in columns if c not in keys and c != order]]
        df = df.select(*[c for c in df.columns if c in wanted])
    others = [c for c in df.columns if c not in keys and c != order]
    if all(isinstance(df.schema[c].dataType, FIXED_SIZE) for c in others):
        # Values of fixed size aggregate in a hash table, with no sort of the input.
        picks = [F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in others]]
        grouped = df.groupBy(*keys).agg(*picks, *extra_aggs)
        return grouped.select(*df.columns, *[c for c in grouped.columns if c not in df.columns])
    pick = F.max(F.struct(F.col(order).alias("__o"), *[F.col(c) for c in others])).alias("__latest")
    grouped = df.groupBy(*keys).agg(pick, *extra_aggs)
    extra_names = [c for c in grouped.columns if c not in keys and c != "__latest"]
    cols = [F.col(c) if c in keys else (F.col("__latest.__o").alias(c) if c == order else F.col(f"__latest.{c}"))
            for c in df.columns]
    return grouped.select(*cols, *[F.col(c) for c in extra_names])


def earliest_value(value: str, order: str = "updated_at") -> Column:
    """Aggregate: the value of the row with the least ``order`` (ties broken by the value)."""
    return F.min(F.struct(F.col(order), F.col(value)))[value]


def state_as_of(df: DataFrame, as_of: dt.datetime, keys: str | Sequence[str] = "id",
                order: str = "updated_at", columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the latest version not after ``as_of``: the source as it stood at that instant."""
    return latest_per_key(df.filter(F.col(order) <= ts_lit(as_of)), keys, order, columns=columns)


def version_counts(keys: str | Sequence[str] = "id", order: str = "updated_at") -> Column:
    return F.count_distinct(F.col(order)).alias("versions")


def latest_of(df: DataFrame, candidates: DataFrame, keys: str | Sequence[str] = "id", order: str = "updated_at",
              columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of each candidate key, all of its versions considered.

    A job interested in the keys whose latest version meets a condition takes as candidates
    the keys with *some* version meeting it, collapses only those, and filters the latest
    versions by the condition again: the result is exact, and the collapse skips the rest of
    the history. The candidate list is a semi-join, broadcast by adaptive execution when
    it is small.
    """
    keys = _keys(keys)
    return latest_per_key(df.join(candidates.select(*keys).distinct(), keys, "left_semi"), keys, order,
                          columns=columns)
