"""Windows, events and covariates against the same written out row by row."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tidecast.operators import features, models

START = datetime(2024, 1, 1)
LENGTHS = {"a": 40, "b": 7, "c": 6, "d": 1}


@pytest.fixture(scope="module")
def values():
    dice = np.random.default_rng(8)
    return {s: dice.normal(size=n).tolist() for s, n in LENGTHS.items()}


@pytest.fixture(scope="module")
def normalized(spark, values):
    return spark.createDataFrame([(s, START + timedelta(days=i), i / 10, v) for s, y in values.items() for i, v in enumerate(y)],
                                 "series_id string, ds timestamp_ntz, t double, y_scaled double").repartition(3)


def test_autoregression_is_least_squares(normalized, values):
    found = {(r.series_id, r.step, r.lag): r.weight for r in models.fit_autoregression(normalized, 4, 2).collect()}
    assert {s for s, _, _ in found} == {"a", "b", "c"}
    for series in ("a", "b", "c"):
        y = np.array(values[series])
        origins = range(3, len(y) - 2)
        lags = np.array([y[i - 3: i + 1][::-1] for i in origins])
        for step in (1, 2):
            best = np.linalg.lstsq(lags, y[[i + step for i in origins]], rcond=None)[0]
            assert [found[series, step, lag] for lag in (1, 2, 3, 4)] == pytest.approx(best, abs=1e-6)


def test_event_windows_move_by_rows(spark):
    rows = spark.createDataFrame([("s", START + timedelta(days=2 * i)) for i in range(6)], "series_id string, ds timestamp_ntz")
    registry = spark.createDataFrame([("s", "shop")], "series_id string, usecase string")
    events = spark.createDataFrame([("fair", START + timedelta(days=4), "shop"), ("fair", START + timedelta(days=4), "shop"),
                                    ("fair", START, "other"), ("sale", START + timedelta(days=10), None)],
                                   "event string, ds timestamp_ntz, scope string")
    found = features.event_windows(features.attach_events(rows, registry, events), -1, 2).collect()
    fired = {(r.feature, (r.ds - START).days // 2) for r in found if r.value}
    assert len(found) == 6 * 2 * 4 and {r.value for r in found} == {0.0, 1.0}
    assert fired == {("fair", 2), ("fair_-1", 1), ("fair_+1", 3), ("fair_+2", 4), ("sale", 5), ("sale_-1", 4)}
    assert sorted(found) == sorted(features.event_windows(features.event_flags(rows, registry, events), -1, 2).collect())


def test_rolling_means(spark, values):
    y = values["a"]
    prepared = spark.createDataFrame([("a", START + timedelta(days=i), v) for i, v in enumerate(y)], "series_id string, ds timestamp_ntz, y double")
    for r in features.rolling_mean_regressor(prepared, (3, 4)).collect():
        i = (r.ds - START).days
        assert r.trailing_mean == pytest.approx(np.mean(y[max(i - r.n + 1, 0): i + 1]))
        assert r.centred_mean == pytest.approx(np.mean(y[max(i - r.n // 2, 0): i + (r.n - 1) // 2 + 1]))


def test_latest_covariate_counts(spark):
    at = [START + timedelta(days=i) for i in range(3)]
    rows = spark.createDataFrame([("s", d) for d in at] + [("none", at[0])], "series_id string, ds timestamp_ntz")
    covariates = spark.createDataFrame(
        [(1, "s", at[0], "price", 1.0, at[0]), (2, "s", at[0], "price", 2.0, at[1]), (3, "s", at[1], "price", 5.0, at[0]),
         (4, "s", at[1], "price", None, at[0]), (5, "s", at[2], "promo", 1.0, at[0])],
        "cov_id long, series_id string, ds timestamp_ntz, name string, value double, recorded_at timestamp_ntz")
    found = {((r.ds - START).days, r.name): r.value for r in features.attach_future_regressors(rows, covariates).collect()}
    assert found == {(0, "price"): 2.0, (1, "price"): None, (2, "price"): None, (0, "promo"): None, (1, "promo"): None, (2, "promo"): 1.0}


def test_sequence_samples_belong_to_the_part_of_their_last_target(spark, small_dir):
    from tidecast import jobs
    found = jobs.sequence_samples(spark, small_dir, n_lags=6, n_forecasts=2).toPandas()
    rows = jobs.prepare_series(spark, small_dir, n_lags=6).toPandas().sort_values("ds")
    for series, own in rows.groupby("series_id"):
        samples, y, n = found[found.series_id == series].sort_values("origin_ds"), own.y.to_numpy(), len(own)
        assert len(samples) == max(n - 7, 0)
        cut = n - int(0.2 * n)
        for i, r in enumerate(samples.itertuples()):
            assert r.time_idx == i and r.role == ("train" if i + 7 < cut else "valid")
            assert np.array([*r.encoder, *r.decoder]) * r.y_scale + r.y_shift == pytest.approx(y[i: i + 8])
