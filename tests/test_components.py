"""Custom components, effects on the trend and backtests against plain least squares per series."""

import math
import re
from datetime import datetime, timedelta

import numpy as np
import pytest

from tidecast import jobs

DAYS = {"5min": 1 / 288, "H": 1 / 24, "D": 1, "W": 7, "MS": 365.25 / 12, "M": 365.25 / 12, "Q": 365.25 / 4}


def micros(times):
    return times.to_numpy("datetime64[us]").astype(np.int64)


def test_custom_components_are_least_squares(spark, small_dir):
    source = jobs.Source(spark, small_dir)
    fitted = jobs.fit_custom_components(spark, small_dir).toPandas().set_index(["series_id", "ds"]).sort_index()
    scaled = jobs.normalize_series(spark, small_dir).toPandas()
    params = source.params().toPandas().set_index(["series_id", "column"])
    periods = dict(source.periods().select("series_id", "period").toPandas().to_numpy())
    freqs = dict(source.registry.select("series_id", "freq").toPandas().to_numpy())
    assert len(fitted) == len(scaled)
    for series, rows in scaled.sort_values("ds").groupby("series_id"):
        day, t = micros(rows.ds) / 86_400e6, rows.t.to_numpy()
        start, span = params.loc[(series, "ds"), ["shift", "scale"]]
        columns = [np.ones(len(t)), t]
        for year in range(2020, 2025):
            place = (datetime(year, 1, 1) - datetime(1970, 1, 1)).total_seconds() * 1e6
            columns.append(np.maximum(t - (place - start) / span, 0))
        period = periods.get(series)
        if period is not None and period >= 3:
            for k in range(1, min(5, math.ceil(period / 2) - 1) + 1):
                angle = 2 * math.pi * k * day / (period * DAYS[freqs[series]])
                columns += [np.sin(angle), np.cos(angle)]
        x, y = np.column_stack(columns), rows.y_scaled.to_numpy()
        shift, scale = params.loc[(series, "y"), ["shift", "scale"]]
        found = fitted.loc[series]
        assert np.allclose(found.trend + found.seasonality, found.yhat)
        miss, best = (found.yhat.to_numpy() - shift) / scale - y, x @ np.linalg.lstsq(x, y, rcond=1e-9)[0] - y
        assert miss @ miss <= (best @ best) * (1 + 1e-6) + 1e-9, (series, miss @ miss, best @ best)


def test_effects_on_the_trend_are_a_fixed_point(spark, small_dir):
    found = jobs.fit_multiplicative_effects(spark, small_dir).toPandas()
    assert not found.duplicated(["series_id", "kind", "name"]).any()
    scaled = jobs.normalize_series(spark, small_dir).toPandas()
    events = jobs.event_windows(spark, small_dir).toPandas()
    regressors = jobs._scaled_regressors(jobs.Source(spark, small_dir)).toPandas()
    tables = {kind: {s: g.pivot(index="ds", columns=name, values="value") for s, g in frame.groupby("series_id")}
              for kind, frame, name in (("event", events, "feature"), ("regressor", regressors, "name"))}
    assert set(found.series_id) <= set(scaled.series_id)
    for series, rows in scaled.groupby("series_id"):
        weights = found[found.series_id == series].set_index(["kind", "name"]).weight
        wide = rows.set_index("ds")
        parts = [tables[kind][series].add_prefix(kind + "|") for kind in tables if series in tables[kind]]
        for part in parts:
            wide = wide.join(part)
        names = [c for part in parts for c in part.columns]
        wide = wide.dropna(subset=names)
        if len(wide) <= len(names) + 2:
            continue  # the error may have no minimum at finite weights
        assert set(weights.index) == {("trend", "intercept"), ("trend", "slope"), *(tuple(n.split("|", 1)) for n in names)}
        effects, y = wide[names].to_numpy(), wide.y_scaled.to_numpy()
        shares = np.array([weights[tuple(n.split("|", 1))] for n in names])
        assert (shares[(effects == 0).all(axis=0)] == 0).all()
        straight = np.column_stack([np.ones(len(y)), wide.t])
        trend, factor = straight @ [weights["trend", "intercept"], weights["trend", "slope"]], 1 + effects @ shares
        for part, rest in ((straight * factor[:, None], 0), (effects * trend[:, None], trend)):
            best = rest + part @ np.linalg.lstsq(part, y - rest, rcond=1e-9)[0]
            assert np.abs(best - trend * factor).max() < 1e-4, series


def test_effects_share_one_preparation_of_the_readings(spark, small_dir, monkeypatch):
    read, clean = [], jobs.rd.clean_readings
    monkeypatch.setattr(jobs.rd, "clean_readings", lambda *args, **more: read.append(1) or clean(*args, **more))
    assert {r.kind for r in jobs.effect_weights(spark, small_dir).select("kind").distinct().collect()} == {"event", "regressor"}
    assert len(read) == 1


def test_samples_are_not_shuffled_for_their_role(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # smaller than a table of all rows
    try:
        plan = jobs.sequence_samples(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan.split("MapInArrow")[0]
