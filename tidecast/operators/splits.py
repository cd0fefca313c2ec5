"""Time-ordered splits, history tails and future rows.

All split sizes come from a series' row count ``N`` and its positions ``idx``,
so every split is a projection and filter over one numbered table: no series
is copied per fold, folds are a key column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.grid import grid_point
from tidecast.operators.features import latest_covariates
from tidecast.plans.ordered import with_index

KEY = ["series_id"]


def numbered(prepared: DataFrame) -> DataFrame:
    """Rows with ``idx`` (position by time) and ``N`` (the series' row count)."""
    n = prepared.groupBy("series_id").agg(F.count(F.lit(1)).alias("N"))
    return with_index(prepared, KEY).join(n, "series_id")


def _floor(x: F.Column) -> F.Column:
    return F.floor(x.cast("double")).cast("long")


def history_tail(prepared: DataFrame, n_lags: int = 10, n_historic: int | str = 0) -> DataFrame:
    """The last ``n_lags + n_historic`` rows per series (all with ``'all'``).

    Series with fewer than ``n_lags`` rows are left out.
    """
    x = numbered(prepared).where(F.col("N") >= n_lags)
    if n_historic != "all":
        x = x.where(F.col("idx") >= F.col("N") - (n_lags + int(n_historic)))
    return x.select("series_id", "ds", "y")


def holdout_split(prepared: DataFrame, n_lags: int = 0, n_forecasts: int = 1, valid_p: float = 0.2,
                  values: tuple[str, ...] = ()) -> DataFrame:
    """``series_id, ds, idx, role`` and the columns ``values``; a row may be both 'train' and 'valid'."""
    x = numbered(prepared)
    s = F.col("N") - n_lags - 2 * n_forecasts + 2
    v = F.greatest(F.lit(1).cast("long"), _floor(F.lit(float(valid_p)) * s))
    cut = s - v + n_lags + n_forecasts - 1
    x = x.withColumn("_s", s).withColumn("_v", v).withColumn("_cut", cut).where(F.col("_s") - F.col("_v") >= 1)
    roles = F.array(F.when(F.col("idx") < F.col("_cut"), F.lit("train")),
                    F.when(F.col("idx") >= F.col("_cut") - n_lags, F.lit("valid")))
    return (x.select("series_id", "ds", "idx", F.explode(roles).alias("role"), *values)
            .where(F.col("role").isNotNull()))


def cv_folds(prepared: DataFrame, n_lags: int = 0, n_forecasts: int = 1, k: int = 5,
             fold_pct: float = 0.1, fold_overlap_pct: float = 0.5, values: tuple[str, ...] = ()) -> DataFrame:
    """``series_id, fold, role, ds, idx`` and the columns ``values`` for ``k`` expanding-window folds, oldest first."""
    x = numbered(prepared)
    s = F.col("N") - n_lags - 2 * n_forecasts + 2
    f = F.greatest(F.lit(1).cast("long"), _floor(F.lit(float(fold_pct)) * s))
    o = _floor(F.lit(float(fold_overlap_pct)) * f)
    x = (x.withColumn("_s", s).withColumn("_f", f).withColumn("_o", o)
         .where((F.col("_o") < F.col("_f"))
                & (F.col("_s") - F.col("_f") - (k - 1) * (F.col("_f") - F.col("_o")) >= F.col("_f"))))
    x = x.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    end = F.col("N") - (k - 1 - F.col("fold")) * (F.col("_f") - F.col("_o"))
    cut = end - F.col("_f") - n_forecasts + 1
    x = x.withColumn("_end", end).withColumn("_cut", cut)
    roles = F.array(F.when(F.col("idx") < F.col("_cut"), F.lit("train")),
                    F.when((F.col("idx") >= F.col("_cut") - n_lags) & (F.col("idx") < F.col("_end")), F.lit("valid")))
    return (x.select("series_id", F.col("fold").cast("int").alias("fold"), F.explode(roles).alias("role"), "ds", "idx", *values)
            .where(F.col("role").isNotNull()))


def cutoff_split(prepared: DataFrame, valid_p: float = 0.2) -> DataFrame:
    """``series_id, ds, idx, role`` with validation from ``N - floor(p N)`` on."""
    x = numbered(prepared)
    cut = F.col("N") - _floor(F.lit(float(valid_p)) * F.col("N"))
    role = F.when(F.col("idx") < cut, F.lit("train")).otherwise(F.lit("valid"))
    return x.select("series_id", "ds", "idx", role.alias("role"))


def future_dates(prepared: DataFrame, registry: DataFrame, periods: int = 1) -> DataFrame:
    """``series_id, step, ds``: the next ``periods`` grid points after each series' last time."""
    last = (prepared.groupBy("series_id").agg(F.max("ds").alias("_last"))
            .join(registry.select("series_id", "freq"), "series_id"))
    steps = last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    return steps.select("series_id", F.col("step").cast("int").alias("step"),
                        grid_point("_last", F.col("step"), "freq").alias("ds"))


def future_frame(prepared: DataFrame, registry: DataFrame, covariates: DataFrame, n_lags: int = 0,
                 n_forecasts: int = 1, periods: int = 1, n_historic: int | str = 0) -> DataFrame:
    """Recent history followed by future rows, with a flag for missing future covariates."""
    periods = n_forecasts if n_lags > 0 else periods
    hist = history_tail(prepared, n_lags, n_historic)
    if periods <= 0 and n_lags + (0 if n_historic == "all" else int(n_historic)) <= 0 and n_historic != "all":
        raise ValueError("a forecast frame needs history or future rows")
    parts = [hist.select("series_id", "ds", "y", F.lit(False).alias("is_future"),
                         F.lit(False).alias("missing_covariate"))]
    if periods > 0:
        fut = future_dates(prepared, registry, periods).join(hist.select("series_id").distinct(), "series_id", "left_semi") \
            if n_lags > 0 else future_dates(prepared, registry, periods)
        names = covariates.select("series_id", "name").distinct()
        kept = latest_covariates(covariates).where(F.col("value").isNotNull())
        need = fut.select("series_id", "ds").join(names, "series_id")
        lacking = (need.join(kept, ["series_id", "ds", "name"], "left_anti")
                   .select("series_id", "ds").distinct().withColumn("_lack", F.lit(True)))
        parts.append(fut.join(lacking, ["series_id", "ds"], "left")
                     .select("series_id", "ds", F.lit(None).cast("double").alias("y"), F.lit(True).alias("is_future"),
                             F.coalesce(F.col("_lack"), F.lit(False)).alias("missing_covariate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
