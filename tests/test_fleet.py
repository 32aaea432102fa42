"""Fleet regressions: SQL oracles for the inputs, brute-force numpy fits for the models."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from salesmart.plans import fleet
from tests.oracle import assert_matches, duck

PLANS = Path(fleet.__file__).parent


@pytest.mark.parametrize("name", ["fleet_features", "fleet_summary", "fleet_standardize"])
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_sql(spark, request, name, scale):
    folder = request.getfixturevalue(scale)
    sql = (PLANS / f"{name}.sql").read_text()
    assert assert_matches(getattr(fleet, name)(spark, folder), folder, sql) > 0


def _xy(folder, where=""):
    rows = duck(folder).execute(f"""SELECT greatest(coalesce(two_wheelers, 0) - 1, 0), coalesce(flatbed_trikes, 0),
        coalesce(standard_trikes, 0), coalesce(vans, 0), rolling_revenue, sub_id FROM branches {where}""").fetchall()
    a = np.array(rows, dtype=float)
    return a[:, :4], a[:, 4], a[:, 5]


def test_ols_matches_least_squares(spark, sf01):
    x, y, sub = _xy(sf01)
    got = {r.segment: r for r in fleet.fleet_ols(spark, sf01).collect()}
    assert set(got) == {0, *map(int, set(sub))}
    for seg, r in got.items():
        m = np.ones(len(y), bool) if seg == 0 else sub == seg
        a = np.hstack([np.ones((m.sum(), 1)), x[m]])
        if m.sum() <= 4 or np.linalg.matrix_rank(a) < 5:
            assert r.coefs is None and r.r2 is None
            continue
        beta = np.linalg.lstsq(a, y[m], rcond=None)[0]
        assert np.allclose(r.coefs, beta[1:], rtol=1e-6, atol=1e-3)
        pred = a @ beta
        r2 = 1 - ((y[m] - pred) ** 2).sum() / ((y[m] - y[m].mean()) ** 2).sum()
        assert r.r2 == pytest.approx(r2, rel=1e-6)
        assert r.mae == pytest.approx(np.abs(y[m] - pred).mean(), rel=1e-6)
        assert r.increasing == bool(np.all(np.diff(beta[1:]) > 0))


def _bayes_rows(x, y, tol=1e-3):
    """Direct evidence maximisation over the rows, via the SVD of the centred design."""
    xc, yc = x - x.mean(0), y - y.mean()
    n = len(y)
    u, s, vt = np.linalg.svd(xc, full_matrices=False)
    eig = s ** 2
    alpha, lam = 1 / np.var(y), 1.0
    old = None
    for _ in range(300):
        coef = vt.T @ (s / (eig + lam / alpha) * (u.T @ yc))
        sse = ((yc - xc @ coef) ** 2).sum()
        gamma = (alpha * eig / (lam + alpha * eig)).sum()
        lam = (gamma + 2e-8) / ((coef ** 2).sum() + 2e-8)
        alpha = (n - gamma + 2e-8) / (sse + 2e-8)
        if old is not None and np.abs(old - coef).sum() < tol:
            break
        old = coef
    return vt.T @ (s / (eig + lam / alpha) * (u.T @ yc))


def test_capacity_report_unfolds_the_best_rising_model(spark, sf001):
    comp = [r for r in fleet.fleet_model_comparison(spark, sf001).collect() if r.best]
    report = fleet.fleet_capacity_report(spark, sf001).orderBy("step").collect()
    if not comp:
        assert report == []
        return
    best = comp[0]
    assert [r.coef for r in report] == pytest.approx(list(best.coefs))
    assert [r.vehicle for r in report] == fleet.VEHICLES
    assert report[0].uplift is None
    assert [r.uplift for r in report[1:]] == pytest.approx(list(best.step_uplift))
    assert {r.method for r in report} == {best.method}
    assert all(r.strength == best.strength and r.last_to_first == pytest.approx(best.last_to_first) for r in report)


def _rows(spark, folder):
    pdf = fleet.fleet_features(spark, folder).toPandas()
    return pdf[fleet.FEATURES].to_numpy(dtype=float), pdf[fleet.TARGET].to_numpy(dtype=float)


def _r2(x, y, c):
    e = y - x @ np.asarray(c)
    return 1 - (e @ e) / (len(y) * y.var())


def test_even_rise_has_the_least_objective_over_rows(spark, sf001):
    x, y = _rows(spark, sf001)
    r = fleet.fleet_smooth_monotone(spark, sf001).first()
    c, unit = np.asarray(r.coefs), y.mean() / x.mean(axis=0).sum()
    low, high = fleet.STEP_BOUNDS

    def objective(steps):
        error = y - x @ (np.cumsum(steps) * unit)
        return error @ error / (y @ y) + r.weight * np.sum(np.diff(steps[1:]) ** 2)

    steps = np.diff(c, prepend=0) / unit
    assert np.all(steps >= low - 1e-6) and np.all(steps <= high + 1e-6) and r.weight in fleet.EVENNESS
    assert r.increasing and r.objective == pytest.approx(objective(steps), rel=1e-6)
    assert r.r2 == pytest.approx(_r2(x, y, c), rel=1e-6, abs=1e-9)
    draw = np.random.default_rng(7)
    near = np.clip(steps + draw.normal(0, 0.05, (2000, len(steps))), low, high)
    assert r.objective <= min(map(objective, [*near, *draw.uniform(low, high, (2000, len(steps)))])) + 1e-9


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_svr_over_spark_has_the_least_objective(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = np.array(fleet.fleet_standardize(spark, folder).select("z1", "z2", "z3", "z4", "zy").repartition(5).collect())
    deviations = np.array(fleet.fleet_features(spark, folder).agg(
        *[F.stddev_pop(c) for c in [*fleet.FEATURES, fleet.TARGET]]).first())
    raw = np.array(fleet.fleet_linear_svr(spark, folder).first().raw)
    w, z, zy = raw * deviations[:-1] / deviations[-1], rows[:, :-1], rows[:, -1]

    def least(weights):
        """The objective with the best intercept, which lies where some row's loss begins."""
        errors = zy - z @ weights
        places = np.concatenate([errors - 0.1, errors + 0.1])
        return 0.5 * weights @ weights + np.maximum(0, np.abs(errors - places[:, None]) - 0.1).sum(axis=1).min()

    found, draw = least(w), np.random.default_rng(1)
    assert all(least(w + size * draw.normal(size=4)) > found - 1e-4 for size in (1e-1, 1e-2, 1e-3, 1e-4) for _ in range(100))


def test_comparison_lists_a_failed_fit_with_its_error(spark, sf001, monkeypatch):
    def broken(feat):
        raise ValueError("no trees today")

    monkeypatch.setattr(fleet, "boosted_models", broken)
    rows = {r.method: r for r in fleet.fleet_model_comparison(spark, sf001).collect()}
    assert rows["boosted_importance"].error == "ValueError: no trees today" and rows["boosted_importance"].coefs is None
    assert len(rows) == 6 and all(r.error is None for m, r in rows.items() if m != "boosted_importance")
