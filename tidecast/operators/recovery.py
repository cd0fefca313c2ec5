"""How well fitted lag weights match the ones that simulated series were made with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.plans.gram import gram_fit


def latest_values(values: DataFrame) -> DataFrame:
    """``series_id, pos, y``: the latest row of every position; positions without a finite value are missing."""
    latest = values.groupBy("series_id", "pos").agg(F.max_by(F.struct("y"), "ar_id").alias("v"))
    return latest.select("series_id", "pos", "v.y").where(F.abs("y") < float("inf"))


def fit_lag_weights(values: DataFrame, orders: DataFrame) -> DataFrame:
    """``series_id, lag, weight, n``: one-step weights on the last ``n_lags`` values, beside a constant level.

    Every value is sent to the positions that look back on it, so no task holds a whole series.
    ``n`` is the number of positions with a value and all lags; series without any have no rows.
    """
    level = values.groupBy("series_id").agg(F.avg("y").alias("level"))
    sent = (values.join(level, "series_id").join(orders, "series_id")
            .select("series_id", "pos", "n_lags", (F.col("y") - F.col("level")).alias("v"),
                    F.explode(F.sequence(F.lit(0), "n_lags")).alias("lag")))
    seen = (sent.groupBy("series_id", (F.col("pos") + F.col("lag")).alias("pos"), "n_lags")
            .agg(F.sort_array(F.collect_list(F.struct("lag", "v"))).alias("seen")).where(F.size("seen") == F.col("n_lags") + 1))
    lags = F.transform(F.slice("seen", F.lit(2), F.col("n_lags")), lambda e: e["v"])
    fits = gram_fit(seen.select("series_id", F.concat(lags, F.array(F.lit(1.0))).alias("x"), F.col("seen")[0]["v"].alias("y")), ["series_id"])
    return (fits.select("series_id", "n", F.posexplode(F.slice("coef", F.lit(1), F.size("coef") - 1)).alias("place", "weight"))
            .select("series_id", (F.col("place") + 1).alias("lag"), "weight", "n"))


def weight_recovery_error(values: DataFrame, true_weights: DataFrame) -> DataFrame:
    """``series_id, n_lags, n, error``: symmetric total percentage error of fitted lag weights.

    The error is 0 for equal weights and 100 for weights that have nothing in common. A lag without a true
    weight has weight 0. ``error`` is null for series with too few values to fit.
    """
    true = true_weights.select("series_id", "lag", F.col("weight").alias("true")).distinct()
    orders = true.groupBy("series_id").agg(F.max("lag").alias("n_lags"))
    both = fit_lag_weights(latest_values(values), orders).join(true, ["series_id", "lag"], "left").fillna(0.0, ["true"])
    size = F.sum(F.abs("weight") + F.abs("true"))
    errors = both.groupBy("series_id").agg(F.max("n").alias("n"), (100 * F.sum(F.abs(F.col("weight") - F.col("true"))) / (1e-8 + size)).alias("error"))
    return orders.join(errors, "series_id", "left").select(
        "series_id", "n_lags", F.coalesce("n", F.lit(0)).alias("n"), F.when(F.col("n") > F.col("n_lags"), F.col("error")).alias("error"))
