"""Fleet regression jobs: revenue per vehicle type, fitted six ways under a rising-coefficient constraint."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators import fleet as ops
from salesmart.operators import fleet_math as fm
from salesmart.sources.tables import Tables

FEATURES, TARGET, ALL = ops.FEATURES, ops.TARGET, ops.ALL
ARR = "array<double>"
KEEP_R2 = 0.3
# Thresholds of the fit-strength bands.
STRONG_R2, MODERATE_R2 = 0.7, 0.5


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return ops.fleet_features(Tables(spark, folder).branches)


def fleet_features(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle counts per branch with one two-wheeler reserved, and its rolling revenue."""
    return _features(spark, folder)


def fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, mean and total of each fleet column."""
    return ops.column_summary(_features(spark, folder), [*FEATURES, TARGET])


def _standardized(feat: DataFrame) -> tuple[DataFrame, dict]:
    stats = ops.population_stats(feat, [*FEATURES, TARGET])
    cols = ops.standardize(feat, [*FEATURES, TARGET], stats)
    names = [f"z{i + 1}" for i in range(len(FEATURES))] + ["zy"]
    return feat.select("id", "sub_id", *FEATURES, TARGET, *[c.alias(n) for c, n in zip(cols, names)]), stats


def fleet_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet features and revenue as z-scores by population deviation."""
    z, _ = _standardized(_features(spark, folder))
    return z.select("id", "z1", "z2", "z3", "z4", "zy")


OLS_SCHEMA = "segment bigint, rows bigint, intercept double, coefs array<double>, increasing boolean"


def _ols_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, row in pdf.iterrows():
        n, mx, my, cov, cxy, _ = ops.unpack(row)
        fit = fm.ols(n, mx, my, cov, cxy)
        if fit is None:
            out.append((row["segment"], n, None, None, None))
        else:
            beta, b0 = fit
            out.append((row["segment"], n, b0, [float(v) for v in beta], fm.strictly_rising(beta)))
    return pd.DataFrame(out, columns=["segment", "rows", "intercept", "coefs", "increasing"])


def ols_models(feat: DataFrame, by: str | None = "sub_id") -> DataFrame:
    """Least squares per segment, solved from one scan's moments."""
    return ops.segment_moments(feat, by=by).groupBy("segment").applyInPandas(_ols_rows, OLS_SCHEMA)


def fleet_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares revenue per vehicle type, overall (segment 0) and per subsidiary, with fit metrics."""
    feat = _features(spark, folder)
    models = ols_models(feat)
    metrics = ops.score(ops.with_segments(feat), models.filter(F.col("coefs").isNotNull()), ["segment"])
    return models.join(metrics, "segment", "left").select("segment", "rows", "intercept", "coefs", "r2", "mae",
                                                          "rmse", "increasing")


BAYES_SCHEMA = "segment bigint, raw array<double>, coefs array<double>, intercept double, fallback boolean, " \
               "increasing boolean"


def _bayes_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, row in pdf.iterrows():
        n, mx, my, cov, cxy, vyy = ops.unpack(row)
        coef, b0, _, _ = fm.bayesian_ridge(n, mx, my, cov, cxy, vyy)
        fallback = bool(np.all(np.abs(coef) < 1000))
        if fallback:
            fit = fm.ols(n, mx, my, cov, cxy)
            if fit is not None:
                coef, b0 = fit
        proj = fm.pava(coef)
        out.append((row["segment"], [float(v) for v in coef], proj, float(b0), fallback, fm.strictly_rising(proj)))
    return pd.DataFrame(out, columns=["segment", "raw", "coefs", "intercept", "fallback", "increasing"])


def bayes_models(feat: DataFrame) -> DataFrame:
    return ops.segment_moments(feat, by=None).groupBy("segment").applyInPandas(_bayes_rows, BAYES_SCHEMA)


def fleet_bayesian_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Evidence-tuned ridge over all branches, with an OLS fallback and a monotone projection."""
    feat = _features(spark, folder)
    models = bayes_models(feat)
    r2 = ops.score(feat.withColumn("segment", F.lit(ALL).cast("bigint")),
                   models.select("segment", F.col("raw").alias("coefs"), "intercept"), ["segment"])
    return models.join(r2, "segment").select("raw", "coefs", "intercept", "fallback", "increasing", "r2")


def _no_intercept_r2(feat: DataFrame, models: DataFrame, keys=("segment",)) -> DataFrame:
    rows = feat.withColumn("segment", F.lit(ALL).cast("bigint"))
    return ops.score(rows, models.withColumn("intercept", F.lit(0.0)), list(keys))


def svr_models(feat: DataFrame) -> DataFrame:
    """Linear epsilon-insensitive fit on standardised data, rescaled to revenue per vehicle.

    Each step of the fit is one pass in which every task adds up loss, gradient and curvature of
    its own rows; only their totals come to the driver, however many rows there are.
    """
    z, stats = _standardized(feat)
    rows = z.select(*[f"z{i + 1}" for i in range(len(FEATURES))], "zy").persist()

    def sums_of(points: np.ndarray, width: float) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                table = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
                sums = fm.svr_sums(table[:, :-1], table[:, -1], points, width)
                yield pa.RecordBatch.from_pydict({"sums": [sums.ravel()]})

        totals = rows.mapInArrow(run, f"sums {ARR}").select(F.posexplode("sums").alias("at", "value"))
        found = dict(totals.groupBy("at").agg(F.sum("value")).collect())
        return np.array([found[i] for i in range(len(found))]).reshape(len(points), -1)

    try:
        w, _ = fm.minimise_svr(len(FEATURES), sums_of)
    finally:
        rows.unpersist()
    sy = stats[TARGET][1]
    raw = [float(v) * sy / stats[c][1] if stats[c][1] > 0 else 0.0 for v, c in zip(w, FEATURES, strict=True)]
    return feat.sparkSession.createDataFrame([(ALL, raw)], f"segment bigint, raw {ARR}")


def _rise_or_lift(factor: float):
    @F.pandas_udf(ARR)
    def rise(raw: pd.Series) -> pd.Series:
        return raw.map(lambda c: list(map(float, c)) if fm.strictly_rising(c) else fm.lift_sorted(c, factor))
    return rise


def fleet_linear_svr(spark: SparkSession, folder: str) -> DataFrame:
    """Linear epsilon-insensitive fit on standardised data, rescaled to revenue and forced to rise."""
    feat = _features(spark, folder)
    models = svr_models(feat).withColumn("coefs", _rise_or_lift(1.05)(F.col("raw")))
    r2 = _no_intercept_r2(feat, models.select("segment", "coefs"))
    return models.join(r2, "segment").select("raw", "coefs", "r2", (F.col("r2") > KEEP_R2).alias("kept"))


SMOOTH_SCHEMA = "segment bigint, weight double, coefs array<double>, objective double, increasing boolean"
# How much uneven steps between vehicle types weigh against the squared error.
EVENNESS = (0.001, 0.01, 0.1)
# Bounds of each step, in units of the mean revenue per vehicle.
STEP_BOUNDS = (0.01, 10.0)
# The most even fit is taken whose error is within this factor of the least one.
ERROR_ROOM = 1.05


def even_rise(row) -> tuple:
    """Coefficients as sums of bounded steps, fitted to the moments of a segment for each weight.

    The first step is the first type's coefficient, the others are the rises from type to type;
    the penalty is on differences between those rises.
    """
    n, mx, my, cov, cxy, vyy = ops.unpack(row)
    xtx, xty, yty = fm.moments_matrix(mx, my, cov, cxy, vyy, n)
    unit = my / np.sum(mx)
    sums = np.tril(np.ones((len(FEATURES), len(FEATURES)))) * unit
    uneven = np.diff(np.eye(len(FEATURES)), axis=0)[1:]
    fits = []
    for weight in EVENNESS:
        q = sums.T @ xtx @ sums / yty + weight * uneven.T @ uneven
        steps = fm.bounded_quadratic(q, sums.T @ xty / yty, *STEP_BOUNDS)
        c = sums @ steps
        error = float(yty - 2 * c @ xty + c @ xtx @ c) / yty
        fits.append((weight, c, error, error + weight * float(np.sum((uneven @ steps) ** 2))))
    room = ERROR_ROOM * min(error for _, _, error, _ in fits)
    weight, c, _, objective = max((f for f in fits if f[2] <= room), key=lambda f: f[0])
    return row["segment"], weight, [float(v) for v in c], objective, fm.strictly_rising(c)


def _smooth_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([even_rise(row) for _, row in pdf.iterrows()],
                        columns=["segment", "weight", "coefs", "objective", "increasing"])


def smooth_models(feat: DataFrame) -> DataFrame:
    return ops.segment_moments(feat, by=None).groupBy("segment").applyInPandas(_smooth_rows, SMOOTH_SCHEMA)


def fleet_smooth_monotone(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded no-intercept fit trading error against evenly rising coefficients, over three weights."""
    feat = _features(spark, folder)
    models = smooth_models(feat)
    r2 = _no_intercept_r2(feat, models.select("segment", "coefs"))
    return models.join(r2, "segment").select("weight", "coefs", "objective", "increasing", "r2", "mae", "rmse")


def boosted_models(feat: DataFrame, seed: int = 42) -> DataFrame:
    """Each type's importance in boosted trees as its share of revenue, spread over its vehicles."""
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        feat.withColumn("label", F.col(TARGET).cast("double")))
    trees = GBTRegressor(maxIter=40, maxDepth=3, seed=seed, featuresCol="features", labelCol="label").fit(data)
    shares = [float(v) for v in trees.featureImportances.toArray()]
    totals = feat.agg(F.sum(TARGET).cast("double"), *[F.sum(c).cast("double") for c in FEATURES]).first()
    each = [share * totals[0] / vehicles if vehicles else 0.0 for share, vehicles in zip(shares, totals[1:], strict=True)]
    return feat.sparkSession.createDataFrame([(ALL, shares, fm.rising_from(each))],
                                             f"segment bigint, importances {ARR}, coefs {ARR}")


def fleet_boosted_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree feature importances turned into rising per-vehicle revenue coefficients."""
    feat = _features(spark, folder)
    models = boosted_models(feat)
    r2 = _no_intercept_r2(feat, models.select("segment", "coefs"))
    return models.join(r2, "segment").select("importances", "coefs", "r2", (F.col("r2") > KEEP_R2).alias("kept"))


HIDDEN_UNITS = 12
HIDDEN_PENALTY = 0.001


def mlp_models(feat: DataFrame, seed: int = 42) -> DataFrame:
    """Response of a one-layer net to one more vehicle of each type, averaged over the branches.

    The hidden layer is drawn once and stays; the output layer is fitted in closed form from sums
    over all rows, so both steps are plain aggregations.
    """
    z, stats = _standardized(feat)
    draw = np.random.default_rng(seed)
    slopes, offsets = draw.normal(0, 0.5, (HIDDEN_UNITS, len(FEATURES))), draw.normal(0, 1, HIDDEN_UNITS)

    def hidden(moved: int | None = None) -> list[Column]:
        """The hidden units' values, with one vehicle more of type ``moved``."""
        more = [1 / stats[c][1] if i == moved and stats[c][1] > 0 else 0.0 for i, c in enumerate(FEATURES)]
        return [F.tanh(sum((float(w) * (F.col(f"z{i + 1}") + more[i]) for i, w in enumerate(unit)), F.lit(float(o))))
                for unit, o in zip(slopes, offsets, strict=True)]

    names = [f"h{i}" for i in range(HIDDEN_UNITS)]
    layer = z.select("zy", *[h.alias(n) for h, n in zip(hidden(), names, strict=True)])
    sums = layer.agg(*[F.avg(F.col(a) * F.col(b)) for a in names for b in [*names, "zy"]]).first()
    table = np.array(sums, np.float64).reshape(HIDDEN_UNITS, HIDDEN_UNITS + 1)
    weights = np.linalg.solve(table[:, :-1] + HIDDEN_PENALTY * np.eye(HIDDEN_UNITS), table[:, -1])
    now = hidden()
    response = z.agg(*[F.avg(sum((float(w) * (b - a) for w, a, b in zip(weights, now, hidden(i), strict=True)), F.lit(0.0)))
                       for i in range(len(FEATURES))]).first()
    raw = [float(v) * stats[TARGET][1] for v in response]
    return feat.sparkSession.createDataFrame([(ALL, raw, fm.rising_from(raw))],
                                             f"segment bigint, raw {ARR}, coefs {ARR}")


def fleet_mlp_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """A small neural net's revenue response to one extra vehicle of each type, forced to rise."""
    feat = _features(spark, folder)
    models = mlp_models(feat)
    r2 = _no_intercept_r2(feat, models.select("segment", "coefs"))
    return models.join(r2, "segment").select("raw", "coefs", "r2", (F.col("r2") > KEEP_R2).alias("kept"))


MODEL_SCHEMA = "method string, segment bigint, coefs array<double>, intercept double"


def fleet_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Fit all six methods over all branches, score them alike, rank by R², and explain the best rising one.

    A method that fails gets a row with its ``error`` and nothing else. Each model is scored with its own intercept (zero for
    the no-intercept fits). For the best strictly rising model the report adds the uplift of
    each vehicle step, the last-to-first ratio, the error relative to mean revenue and a
    strength band.
    """
    feat = _features(spark, folder)
    parts = {
        "ols": lambda: ols_models(feat, by=None).select("segment", "coefs", "intercept"),
        "smooth_monotone": lambda: smooth_models(feat).select("segment", "coefs", F.lit(0.0).alias("intercept")),
        "boosted_importance": lambda: boosted_models(feat).select("segment", "coefs",
                                                                  F.lit(0.0).alias("intercept")),
        "bayesian_ridge": lambda: bayes_models(feat).select("segment", "coefs", "intercept"),
        "linear_svr": lambda: svr_models(feat).select("segment", _rise_or_lift(1.05)(F.col("raw")).alias("coefs"),
                                                      F.lit(0.0).alias("intercept")),
        "mlp_sensitivity": lambda: mlp_models(feat).select("segment", "coefs", F.lit(0.0).alias("intercept")),
    }
    fitted, failed = [], []
    for method, build in parts.items():
        try:
            fitted.extend((method, int(r.segment), list(r.coefs) if r.coefs is not None else None, r.intercept)
                          for r in build().collect())
        except Exception as exc:  # reported, the other methods are still compared
            failed.append((method, f"{type(exc).__name__}: {exc}"))
    failed += [(method, "no solution for these rows") for method, _, coefs, _ in fitted if coefs is None]
    models = spark.createDataFrame(fitted, MODEL_SCHEMA).filter(F.col("coefs").isNotNull())
    rows = feat.withColumn("segment", F.lit(ALL).cast("bigint"))
    metrics = ops.score(rows, models, ["method"])
    mean_y = feat.agg(F.avg(TARGET)).scalar()
    rising = F.aggregate(F.sequence(F.lit(1), F.size("coefs") - 1), F.lit(True),
                         lambda acc, i: acc & (F.element_at("coefs", i + 1) > F.element_at("coefs", i)))
    no_intercept_fits = ["boosted_importance", "linear_svr", "mlp_sensitivity"]
    kept = ~F.col("method").isin(no_intercept_fits) | (F.col("r2") > KEEP_R2)
    table = models.join(metrics, "method").withColumn("increasing", rising).withColumn("kept", kept)
    # The model table has one row per method, so ranking it in a single window is free.
    ranked = table.withColumn("rank", F.rank().over(Window.orderBy(F.col("r2").desc_nulls_last())))
    best_w = Window.orderBy((F.col("increasing") & F.col("kept")).desc(), F.col("r2").desc_nulls_last())
    ranked = ranked.withColumn("__pick", F.row_number().over(best_w))
    best = (F.col("__pick") == 1) & F.col("increasing") & F.col("kept")
    uplift = F.transform(F.sequence(F.lit(2), F.size("coefs")),
                         lambda i: (F.element_at("coefs", i) - F.element_at("coefs", i - 1))
                         / F.element_at("coefs", i - 1))
    strength = (F.when(F.col("r2") > STRONG_R2, F.lit("strong")).when(F.col("r2") > MODERATE_R2, F.lit("moderate"))
                .otherwise(F.lit("weak")))
    compared = ranked.select(
        "method", "rank", "coefs", "intercept", "r2", "mae", "rmse", "increasing", "kept",
        best.alias("best"),
        F.when(best, uplift).alias("step_uplift"),
        F.when(best, F.element_at("coefs", -1) / F.element_at("coefs", 1)).alias("last_to_first"),
        F.when(best, F.col("rmse") / mean_y).alias("relative_error"),
        F.when(best, strength).alias("strength"))
    return compared.unionByName(spark.createDataFrame(failed, "method string, error string"), allowMissingColumns=True)


# Vehicle types in the order of the fleet features, the order their coefficients must rise in.
VEHICLES = ["two_wheelers", "flatbed_trikes", "standard_trikes", "vans"]


def fleet_capacity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The best rising fleet model, one row per vehicle step.

    Each row carries the vehicle type, its revenue coefficient, the uplift over the previous
    type (NULL for the first), and the model's last-to-first ratio, relative error and
    strength band. Empty when no fitted model rises strictly.
    """
    best = fleet_model_comparison(spark, folder).filter(F.col("best"))
    steps = best.select("method", "r2", "last_to_first", "relative_error", "strength",
                        F.posexplode("coefs").alias("pos", "coef"))
    prev = F.lag("coef").over(Window.partitionBy("method").orderBy("pos"))
    return steps.select(
        "method", (F.col("pos") + 1).alias("step"),
        F.element_at(F.array(*[F.lit(v) for v in VEHICLES]), F.col("pos") + 1).alias("vehicle"), "coef",
        ((F.col("coef") - prev) / prev).alias("uplift"), "last_to_first", "relative_error", "strength", "r2")
