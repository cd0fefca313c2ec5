import random

import pytest

from tidecast.operators.recovery import fit_lag_weights, latest_values, weight_recovery_error

VALUES, WEIGHTS = "ar_id bigint, series_id string, pos bigint, y double", "weight_id bigint, series_id string, lag int, weight double"


def _series():
    """A noise-free series around a level of 50: half the last value less a fifth of the one before, restarted at times."""
    draw, y = random.Random(1), []
    for pos in range(300):
        y.append(50 + draw.uniform(-9, 9) if pos % 10 < 2 else 50 + 0.5 * (y[-1] - 50) - 0.2 * (y[-2] - 50))
    return y


def test_known_weights_are_recovered(spark):
    y = _series()
    # Positions that restart the series are missing as targets: their own value is only known to later ones.
    rows = [(i, "a", p + 5 * (p // 10), v) for i, (p, v) in enumerate(enumerate(y))]
    rows += [(1000, "a", 3, None), (1001, "a", 3, y[3]), (-1, "a", 4, 1e6), (2000, "short", 0, 1.0)]
    values = spark.createDataFrame(rows, VALUES)
    orders = spark.createDataFrame([("a", 2)], "series_id string, n_lags int")
    fitted = {r.lag: r.weight for r in fit_lag_weights(latest_values(values), orders).collect()}
    assert fitted == {1: pytest.approx(0.5), 2: pytest.approx(-0.2)}

    true = spark.createDataFrame([(1, "a", 2, -0.2), (1, "a", 2, -0.2), (2, "short", 1, 0.5)], WEIGHTS)
    found = {r.series_id: r for r in weight_recovery_error(values, true).collect()}
    assert found["a"].error == pytest.approx(100 * 0.5 / 0.9)
    assert (found["short"].n, found["short"].error) == (0, None)
