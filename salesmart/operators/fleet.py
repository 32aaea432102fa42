"""Revenue per vehicle type: fleet features, moments, fits under an ordering constraint, scoring.

The input is the branch master with its fleet counts. Every pass over branch rows is a
Spark aggregation: second moments per segment come from one ``rollup`` scan (each
subsidiary and all branches together), and every model is scored by joining a small model
table to the rows. Closed-form fits (least squares, evidence-tuned ridge, the smooth
monotone fit) run on the moment rows only. Fits that need the rows themselves (linear SVR,
the neural net) run per segment in ``applyInPandas``; a segment is bounded by the size of
the branch master list.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import reserve_units

FEATURES = ["x1", "x2", "x3", "x4"]
TARGET = "y"
ALL = 0


def fleet_features(branches: DataFrame) -> DataFrame:
    """One row per branch: vehicle counts (one two-wheeler held in reserve, missing as 0) and revenue."""
    zero = F.lit(0)
    return branches.select(
        "id", "sub_id", reserve_units("two_wheelers").cast("int").alias("x1"),
        F.coalesce("flatbed_trikes", zero).cast("int").alias("x2"),
        F.coalesce("standard_trikes", zero).cast("int").alias("x3"),
        F.coalesce("vans", zero).cast("int").alias("x4"),
        F.col("rolling_revenue").cast("bigint").alias("y"))


def column_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count, mean and total per column, from one aggregation unpivoted to one row per column."""
    aggs = [F.count("*").alias("rows")]
    for c in cols:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.sum(c).cast("double").alias(f"total_{c}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', mean_{c}, total_{c}" for c in cols)
    return wide.selectExpr("rows", f"stack({len(cols)}, {stack}) AS (column, mean, total)").select(
        "column", F.col("rows").cast("bigint").alias("rows"), "mean", "total")


def population_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column: one aggregated row brought to the driver."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (float(row[f"m_{c}"] or 0.0), float(row[f"s_{c}"] or 0.0)) for c in cols}


def standardize(df: DataFrame, cols: Sequence[str], stats: dict[str, tuple[float, float]],
                prefix: str = "z") -> list[Column]:
    """Z-scores by population deviation; a column without spread gives 0."""
    out = []
    for c in cols:
        m, s = stats[c]
        out.append((((F.col(c) - F.lit(m)) / F.lit(s)) if s > 0 else F.lit(0.0)).cast("double"))
    return out


def segment_moments(df: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET,
                    by: str | None = "sub_id") -> DataFrame:
    """Per segment (each ``by`` value, and ``0`` for all rows): count, means and population covariances."""
    aggs = [F.count("*").alias("n"), *[F.avg(c).alias(f"m_{c}") for c in [*features, target]]]
    for i, a in enumerate(features):
        for b in features[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
        aggs.append(F.covar_pop(a, target).alias(f"c_{a}_{target}"))
    aggs.append(F.var_pop(target).alias("v_y"))
    if by is None:
        return df.agg(*aggs).withColumn("segment", F.lit(ALL).cast("bigint"))
    g = df.rollup(by).agg(F.grouping(by).alias("__total"), *aggs)
    return g.withColumn("segment", F.when(F.col("__total") == 1, F.lit(ALL)).otherwise(F.col(by)).cast("bigint")) \
        .drop("__total", by)


def unpack(row: pd.Series, features: Sequence[str] = FEATURES, target: str = TARGET):
    """(n, means of x, mean of y, covariance matrix, covariance with y, variance of y) of a moment row."""
    k = len(features)
    cov = np.zeros((k, k))
    for i, a in enumerate(features):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = float(row[f"c_{a}_{features[j]}"])
    cxy = np.array([float(row[f"c_{a}_{target}"]) for a in features])
    mx = np.array([float(row[f"m_{a}"]) for a in features])
    return int(row["n"]), mx, float(row[f"m_{target}"]), cov, cxy, float(row["v_y"])


def with_segments(df: DataFrame, by: str = "sub_id") -> DataFrame:
    """Each row once for its own segment and once for the all-rows segment ``0``."""
    return df.withColumn("segment", F.explode(F.array(F.lit(ALL).cast("bigint"), F.col(by).cast("bigint"))))


def prediction(coefs: str = "coefs", intercept: str = "intercept", features: Sequence[str] = FEATURES) -> Column:
    out = F.coalesce(F.col(intercept), F.lit(0.0))
    for i, c in enumerate(features):
        out = out + F.col(coefs)[i] * F.col(c)
    return out


def score(rows: DataFrame, models: DataFrame, keys: Sequence[str], join_keys: Sequence[str] = ("segment",),
          features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """R², MAE and RMSE of each model (coefficients and intercept) over its rows.

    ``models`` holds one row per model, a table bounded by segments times methods; it is the
    output of a fit, so adaptive execution measures it and broadcasts it rather than computing
    it twice for a size check. The errors are reduced by one grouped aggregation.
    """
    joined = rows.join(models, list(join_keys))
    e = F.col(target) - prediction(features=features)
    agg = joined.groupBy(*keys).agg(F.count("*").alias("__n"), F.sum(e * e).alias("__sse"),
                                    F.avg(F.abs(e)).alias("mae"), F.var_pop(target).alias("__v"))
    return agg.select(*keys, F.when(F.col("__v") > 0, 1 - F.col("__sse") / (F.col("__n") * F.col("__v")))
                      .alias("r2"), "mae", F.sqrt(F.col("__sse") / F.col("__n")).alias("rmse"))
