import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.operators import models as mdl
from tidecast.operators import scaling as sc
from tidecast.plans import blocks
from tidecast.plans.losses import huber_value, loss_of
from tidecast.session import stage

T0 = dt.datetime(2019, 1, 6)


def _planted(spark, n=730, spikes=()):
    """Made-up daily series: a trend with a hinge at the fifth changepoint and a weekly cycle."""
    rows = []
    for key, slope in (("p", 2.0), ("q", -1.0)):
        for i in range(n):
            d = T0 + dt.timedelta(days=i)
            days = (d - dt.datetime(1970, 1, 1)).days
            t = i / (n - 1)
            y = 10 + slope * t + 3 * max(t - 0.9 * 5 / 11, 0) + 0.5 * math.sin(2 * math.pi * days / 7)
            if i in spikes:
                y += 50
            rows.append((key, d, y))
    return spark.createDataFrame(rows, "series_id string, ds timestamp_ntz, y double")


def _normalized(df):
    return sc.normalize(df, sc.scaling_params(df))


def test_linear_trend_matches_polyfit(spark):
    df = _planted(spark)
    norm = _normalized(df)
    got = {r.series_id: r for r in mdl.fit_linear_trend(norm).collect()}
    for key in ("p", "q"):
        pdf = norm.where(F.col("series_id") == key).toPandas()
        slope, inter = np.polyfit(pdf["t"], pdf["y_scaled"], 1)
        assert math.isclose(got[key].slope, slope, rel_tol=1e-9)
        assert math.isclose(got[key].intercept, inter, rel_tol=1e-9, abs_tol=1e-12)


def _plain_huber(x, y, passes=300):
    """Weights of the smallest mean Huber loss, by plain reweighting."""
    weights = np.linalg.lstsq(x, y, rcond=None)[0]
    for _ in range(passes):
        trust = np.sqrt(1 / np.maximum(np.abs(x @ weights - y), 1))
        weights = np.linalg.lstsq(x * trust[:, None], y * trust, rcond=None)[0]
    return weights


@pytest.mark.parametrize("block", [8192, 50])
def test_huber_fit_is_the_smallest_and_resists_spikes(spark, monkeypatch, block):
    monkeypatch.setattr(blocks, "BLOCK", block)  # the same result however a series is cut
    norm = _normalized(_planted(spark, spikes=(100, 300, 500)))
    design = stage(mdl.decomposable_design(norm, None))
    found = {r.series_id: r for r in mdl.robust_fit(design, ["series_id"], "huber").collect()}
    squares = {r.series_id: np.array(r.coef) for r in mdl.robust_fit(design, ["series_id"], "mse").collect()}
    for key, rows in design.toPandas().groupby("series_id"):
        x, y = np.stack(rows["x"].to_numpy()), rows["y"].to_numpy()
        loss = lambda b: float(np.mean(huber_value(x @ b - y)))
        assert found[key].n == len(y)
        assert math.isclose(found[key].loss, loss(_plain_huber(x, y)), rel_tol=1e-6)
        assert math.isclose(loss(np.array(found[key].coef)), found[key].loss, rel_tol=1e-6)
        assert loss(np.array(found[key].coef)) < loss(squares[key])
        assert np.allclose(x @ squares[key], x @ np.linalg.lstsq(x, y, rcond=None)[0], atol=1e-7)


def test_loss_given_as_a_function(spark):
    norm = _normalized(_planted(spark, spikes=(100, 101)))
    design = stage(mdl.decomposable_design(norm, None, 1))
    smooth = lambda e: np.log(np.cosh(np.clip(e, -300, 300)))
    found = {r.series_id: np.array(r.coef) for r in mdl.robust_fit(design, ["series_id"], loss_of(smooth)).collect()}
    for key, rows in design.toPandas().groupby("series_id"):
        x, y = np.stack(rows["x"].to_numpy()), rows["y"].to_numpy()
        slope = x.T @ np.tanh(x @ found[key] - y) / len(y)  # 0 where the mean loss is smallest
        assert np.abs(slope).max() < 1e-5


def test_multiplicative_fit_recovers_planted_effects(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK", 64)
    dice = np.random.default_rng(0)
    t = np.linspace(0, 1, 400)
    trend, season = np.column_stack([np.ones(400), t]), np.column_stack([np.sin(10 * np.pi * t), np.cos(10 * np.pi * t)])
    y = (1 + 2 * t) * (1 + season @ [0.2, -0.1]) + dice.normal(scale=0.01, size=400)
    names = [("trend", "intercept"), ("trend", "slope"), ("s", "sin_1"), ("s", "cos_1")]
    design = spark.createDataFrame([("a", [*map(float, a), *map(float, b)], float(v), names, 2) for a, b, v in zip(trend, season, y)],
                                   "series_id string, x array<double>, y double, names array<struct<component:string,name:string>>, n_trend int")
    found = {(r.component, r.name): r.value for r in mdl.fit_multiplicative(design).collect()}
    assert [found[n] for n in names] == pytest.approx([1, 2, 0.2, -0.1], abs=0.02)


def test_multiplicative_fits_are_fixed_points(spark, small_dir):
    from tidecast import jobs
    source = jobs.Source(spark, small_dir)
    design = stage(mdl.decomposable_design(source.normalized(0), jobs._seasons(source)))
    names = design.groupBy("series_id").agg(F.first("names").alias("names"), F.first("n_trend").alias("k")).collect()
    weights = {(r.series_id, r.component, r.name): r.value for r in mdl.fit_multiplicative(design).collect()}
    rows = design.select("series_id", "x", "y").toPandas().groupby("series_id")
    assert len(names) > 20
    for r in names:
        g = rows.get_group(r.series_id)
        X, y = np.stack(g["x"].to_numpy()), g["y"].to_numpy()
        if len(y) < X.shape[1]:
            continue  # the error may have no minimum at finite weights
        b = np.array([weights[r.series_id, n.component, n.name] for n in r.names])
        trend, season = X[:, : r.k] @ b[: r.k], 1 + X[:, r.k :] @ b[r.k :]
        for part, rest in ((X[:, : r.k] * season[:, None], 0), (X[:, r.k :] * trend[:, None], trend)):
            if part.shape[1]:
                best = rest + part @ np.linalg.lstsq(part, y - rest, rcond=1e-7)[0]
                assert np.abs(best - trend * season).max() < 1e-4, r.series_id


def test_history_follows_the_passes(spark):
    norm = _normalized(_planted(spark, n=120, spikes=(30,)))
    design = stage(mdl.decomposable_design(norm, None, 3).withColumn("role", F.when(F.col("t") < 0.8, "train").otherwise("valid")))
    history = {(r.series_id, r.iteration, r.split, r.metric): r.value for r in mdl.fit_history(design, iters=3).collect()}
    for key, rows in design.toPandas().groupby("series_id"):
        parts = {role: (np.stack(g["x"].to_numpy()), g["y"].to_numpy()) for role, g in rows.groupby("role")}
        for passes in range(4):
            weights = _plain_huber(*parts["train"], passes)
            for role, (x, y) in parts.items():
                miss = x @ weights - y
                if (key, passes, role, "Loss") in history or passes < 2:
                    assert history[key, passes, role, "Loss"] == pytest.approx(np.mean(huber_value(miss)), rel=1e-6, abs=1e-12)
                    assert history[key, passes, role, "MAE"] == pytest.approx(np.abs(miss).mean(), rel=1e-6)
                    assert history[key, passes, role, "RMSE"] == pytest.approx(math.sqrt(np.mean(miss**2)), rel=1e-6)


def test_blocks_without_features_give_the_same_fit(spark):
    rows = [("a", dt.datetime(2020, 1, 1) + dt.timedelta(hours=6 * i), i / 399, (i * 37 % 101) / 101 + (i % 28 > 20)) for i in range(400)]
    norm = spark.createDataFrame(rows, "series_id string, ds timestamp_ntz, t double, y_scaled double")
    seasons = spark.createDataFrame([("a", "weekly", 7.0, 3)], "series_id string, name string, period_days double, fourier_order int")
    blocks = mdl.decomposable_blocks(norm, seasons, 3)
    assert "x" not in blocks.columns
    whole, compact = (mdl.robust_fit(d, ["series_id"]).first() for d in (mdl.decomposable_design(norm, seasons, 3), blocks))
    assert compact.n == whole.n == 400 and len(compact.coef) == 11
    assert np.allclose(compact.coef, whole.coef, atol=1e-6) and abs(compact.loss - whole.loss) < 1e-9
