"""Keyed merges and change-window helpers, as pure DataFrame functions.

Merges are anti-join plus union: target rows whose key is absent from the batch survive,
and every batch row is added. Keys are compared null-safely, which Spark still plans as a
hash-partitioned equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    """Join condition on equal keys, where NULL equals NULL; the right side's key names carry ``prefix``."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = c if cond is None else cond & c
    return cond


def key_set(df: DataFrame, keys: Sequence[str], prefix: str, flag: str | None = None) -> DataFrame:
    out = df.select(*[F.col(k).alias(f"{prefix}{k}") for k in keys]).distinct()
    return out.withColumn(flag, F.lit(True)) if flag else out


def without_keys(df: DataFrame, gone: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key isn't among those of ``gone``."""
    listed = key_set(gone, keys, "__b_")
    return df.join(listed, null_safe(df, listed, keys, "__b_"), "left_anti")


def merge_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is absent from the batch, plus every batch row, with ``is_new``.

    ``is_new`` is true for batch rows whose key the target does not hold. Several batch rows
    with one key are all kept.
    """
    kept = without_keys(target, batch, keys).withColumn("is_new", F.lit(False))
    tk = key_set(target, keys, "__t_", "__in_target")
    flagged = (batch.join(tk, null_safe(batch, tk, keys, "__t_"), "left")
               .withColumn("is_new", F.col("__in_target").isNull())
               .select(*batch.columns, "is_new"))
    return kept.select(*batch.columns, "is_new").unionByName(flagged)


def high_water_mark(col: str) -> Column:
    """Aggregate: the greatest value of ``col``, 0 for an empty table."""
    return F.coalesce(F.max(col), F.lit(0))


def split_by_high_water_mark(batch: DataFrame, target: DataFrame, col: str) -> DataFrame:
    """Label batch rows above the target's greatest ``col`` as appendable (``is_new``), others as upserts."""
    mark = target.agg(high_water_mark(col)).scalar()
    return batch.withColumn("is_new", F.col(col) > mark)
