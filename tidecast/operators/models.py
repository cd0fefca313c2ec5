"""The decomposable forecasting model, fitted for every series at once.

In scaled units, for target time ``t``:

    fitted = trend(t) * (1 + multiplicative(t)) + additive(t) + AR terms
    trend(t) = intercept + slope * t + sum_j delta_j * max(t - c_j, 0)

Design rows carry the feature vector ``x`` of each sample; squared-loss fits
go through :func:`tidecast.plans.gram.gram_fit`. Losses other than squared
(Huber, absolute, user-given) and the multiplicative form take several passes
over blocks of rows (:mod:`tidecast.plans.blocks`), whatever the series' length.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.timecols import days_since_epoch
from tidecast.operators.features import changepoints, hinge_array
from tidecast.operators.proportional import fit_proportional
from tidecast.operators.windows import sample_blocks, windows_of
from tidecast.plans.blocks import Block, Step, design_blocks, fit_by_passes, row_blocks, with_keys
from tidecast.plans.gram import gram_fit, solve_min_norm
from tidecast.plans.losses import LOSSES, Loss, loss_sums, next_weights, triangle
from tidecast.session import stage

KEY = ["series_id"]
NAME = T.StructType([T.StructField("component", T.StringType()), T.StructField("name", T.StringType())])


# -- design rows ----------------------------------------------------------------

def season_terms(seasons: DataFrame) -> DataFrame:
    """Per series the ordered Fourier terms ``(name, k, period_days)``."""
    terms = seasons.select("series_id", "name", "period_days",
                           F.explode(F.sequence(F.lit(1), F.col("fourier_order"))).alias("k"))
    return terms.groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.struct("name", "k", "period_days"))).alias("terms"))


def fourier_values(ds: Column, terms: Column) -> Column:
    """``[sin_1, cos_1, sin_2, ...]`` for each term, in term order."""
    d = days_since_epoch(ds)
    return F.flatten(F.transform(terms, lambda e: F.array(
        F.sin(F.lit(2 * math.pi) * e["k"] * d / e["period_days"]),
        F.cos(F.lit(2 * math.pi) * e["k"] * d / e["period_days"]))))


def fourier_names(terms: Column) -> Column:
    return F.flatten(F.transform(terms, lambda e: F.array(
        F.struct(e["name"].alias("component"), F.concat(F.lit("sin_"), e["k"].cast("string")).alias("name")),
        F.struct(e["name"].alias("component"), F.concat(F.lit("cos_"), e["k"].cast("string")).alias("name")))))


def trend_names(n_changepoints: int) -> Column:
    names = [F.struct(F.lit("trend").alias("component"), F.lit(n).alias("name")) for n in ("intercept", "slope")]
    names += [F.struct(F.lit("trend").alias("component"), F.lit(f"delta_{j}").alias("name"))
              for j in range(1, n_changepoints + 1)]
    return F.array(*names)


def trend_values(t: Column, n_changepoints: int, changepoints_range: float) -> Column:
    cps = changepoints(n_changepoints, changepoints_range)
    return F.concat(F.array(F.lit(1.0), t), hinge_array(t, cps))


def decomposable_design(normalized: DataFrame, seasons: DataFrame | None, n_changepoints: int = 10,
                        changepoints_range: float = 0.9) -> DataFrame:
    """Rows ``series_id, ds, t, y, x, names, n_trend``: trend columns then Fourier columns."""
    rows = normalized.select("series_id", "ds", "t", F.col("y_scaled").alias("y"))
    trend = trend_values(F.col("t"), n_changepoints, changepoints_range)
    if seasons is None:
        return rows.select("*", trend.alias("x"), trend_names(n_changepoints).alias("names"),
                           F.lit(2 + n_changepoints).alias("n_trend"))
    terms = season_terms(seasons)
    joined = rows.join(terms, "series_id", "left").withColumn(
        "terms", F.coalesce("terms", F.array().cast(terms.schema["terms"].dataType)))
    return joined.select("series_id", "ds", "t", "y",
                         F.concat(trend, fourier_values(F.col("ds"), F.col("terms"))).alias("x"),
                         F.concat(trend_names(n_changepoints), fourier_names(F.col("terms"))).alias("names"),
                         F.lit(2 + n_changepoints).alias("n_trend"))


def decomposable_blocks(normalized: DataFrame, seasons: DataFrame | None, n_changepoints: int = 10,
                        changepoints_range: float = 0.9, others: tuple[str, ...] = ()) -> DataFrame:
    """The rows of `decomposable_design` as blocks that hold what the features are made from.

    The features themselves, dozens for each row, come into being where a block is worked on.
    """
    blocks = row_blocks(normalized.select("series_id", "t", days_since_epoch(F.col("ds")).alias("day"), F.col("y_scaled").alias("y"), *others))
    if seasons is None:
        blocks = blocks.withColumn("terms", F.array().cast("array<struct<name:string,k:int,period_days:double>>"))
    else:
        terms = season_terms(seasons)
        blocks = blocks.join(terms, "series_id", "left").withColumn("terms", F.coalesce("terms", F.array().cast(terms.schema["terms"].dataType)))
    places = F.array(*map(F.lit, changepoints(n_changepoints, changepoints_range))).cast("array<double>")
    return stage(blocks.select(
        "*", F.col("terms.k").cast("array<double>").alias("k"), F.col("terms.period_days").alias("period"), places.alias("changepoints"),
        F.concat(trend_names(n_changepoints), fourier_names(F.col("terms"))).alias("names")).drop("terms"))


def coefficient_rows(fits: DataFrame, names: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Explode ``coef`` against ``names`` to ``keys, component, name, value``."""
    z = fits.join(names, keys).select(*keys, F.arrays_zip("names", "coef").alias("z"))
    return z.select(*keys, F.explode("z").alias("e")).select(
        *keys, F.col("e.names.component").alias("component"), F.col("e.names.name").alias("name"),
        F.col("e.coef").alias("value"))


def names_of(design: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """The names of the features of each key, from a design or its blocks."""
    return design.groupBy(*keys).agg(F.first("names").alias("names"))


# -- closed-form and squared-loss fits ----------------------------------------------

def fit_linear_trend(normalized: DataFrame, growth: str = "linear") -> DataFrame:
    """Level (``off``) or level and slope (``linear``) per series, with the fit's RMSE."""
    t, y = F.col("t"), F.col("y_scaled")
    g = normalized.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(y).alias("_my"), F.avg(t).alias("_mt"),
        F.var_pop(t).alias("_vt"), F.covar_pop(t, y).alias("_c"), F.var_pop(y).alias("_vy"))
    g = g.where(F.col("n_rows") >= 2)
    if growth == "off":
        slope, inter = F.lit(0.0), F.col("_my")
        mse = F.col("_vy")
    elif growth == "linear":
        slope = F.when(F.col("_vt") > 0, F.col("_c") / F.col("_vt")).otherwise(F.lit(0.0))
        inter = F.col("_my") - slope * F.col("_mt")
        mse = F.col("_vy") - F.when(F.col("_vt") > 0, F.col("_c") * F.col("_c") / F.col("_vt")).otherwise(0.0)
    else:
        raise ValueError(f"unknown growth {growth!r}")
    return g.select("series_id", F.lit(growth).alias("growth"), inter.alias("intercept"), slope.alias("slope"),
                    "n_rows", F.sqrt(F.greatest(mse, F.lit(0.0))).alias("rmse"))


def fit_piecewise_trend(normalized: DataFrame, n_changepoints: int = 10,
                        changepoints_range: float = 0.9) -> DataFrame:
    """``series_id, name, value``: intercept, slope and one delta per changepoint."""
    d = decomposable_design(normalized, None, n_changepoints, changepoints_range)
    rows = coefficient_rows(gram_fit(d, KEY), names_of(d))
    return rows.select("series_id", "name", "value")


def fit_discontinuous_trend(changepoint_rows: DataFrame, normalized: DataFrame) -> DataFrame:
    """Own intercept and slope per trend segment (least squares within the segment)."""
    x = changepoint_rows.select("series_id", "ds", "segment").join(
        normalized.select("series_id", "ds", "t", "y_scaled"), ["series_id", "ds"])
    t, y = F.col("t"), F.col("y_scaled")
    g = x.groupBy("series_id", "segment").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(y).alias("_my"), F.avg(t).alias("_mt"),
        F.var_pop(t).alias("_vt"), F.covar_pop(t, y).alias("_c"))
    slope = F.when(F.col("_vt") > 0, F.col("_c") / F.col("_vt")).otherwise(F.lit(0.0))
    return g.select("series_id", "segment", (F.col("_my") - slope * F.col("_mt")).alias("intercept"),
                    slope.alias("slope"), "n_rows")


def fit_seasonality(normalized: DataFrame, seasons: DataFrame) -> DataFrame:
    """``series_id, component, name, value`` of a linear trend plus Fourier terms."""
    d = decomposable_design(normalized, seasons, 0)
    return coefficient_rows(gram_fit(d, KEY), names_of(d))


def fit_with_features(normalized: DataFrame, features: DataFrame, name_col: str, value_col: str,
                      drop_incomplete: bool = False) -> DataFrame:
    """Linear trend plus extra long-form features, one weight each.

    ``features`` holds ``series_id, ds, <name_col>, <value_col>``, or the last two in an
    array ``features`` per row; every series uses the sorted set of its own feature names. Returns
    ``series_id, feature, weight`` with rows 'intercept' and 'slope'.
    """
    if "features" in features.columns:
        pairs = F.transform("features", lambda e: F.struct(e[name_col].alias("f"), e[value_col].alias("v")))
        wide = features.select("series_id", "ds", F.sort_array(pairs).alias("fv"))
    else:
        wide = (features.groupBy("series_id", "ds")
                .agg(F.sort_array(F.collect_list(F.struct(F.col(name_col).alias("f"), F.col(value_col).alias("v"))))
                     .alias("fv")))
    rows = normalized.select("series_id", "ds", "t", F.col("y_scaled").alias("y")).join(wide, ["series_id", "ds"])
    if drop_incomplete:
        rows = rows.where(F.forall("fv", lambda e: e["v"].isNotNull()))
    x = F.concat(F.array(F.lit(1.0), F.col("t")), F.transform("fv", lambda e: e["v"]))
    names = F.concat(F.array(F.struct(F.lit("trend").alias("component"), F.lit("intercept").alias("name")),
                             F.struct(F.lit("trend").alias("component"), F.lit("slope").alias("name"))),
                     F.transform("fv", lambda e: F.struct(F.lit("feature").alias("component"), e["f"].alias("name"))))
    d = stage(rows.select("series_id", "y", x.alias("x"), names.alias("names")))
    out = coefficient_rows(gram_fit(d, KEY), names_of(d))
    return out.select("series_id", F.col("name").alias("feature"), F.col("value").alias("weight"))


def fit_autoregression(normalized: DataFrame, n_lags: int, n_forecasts: int) -> DataFrame:
    """``series_id, step, lag, weight``: direct AR without bias, one fit per step over all samples.

    The products of all values within a sample, summed once, hold the least-squares system of every step.
    """
    def add_up(block: Block, weights: np.ndarray | None) -> np.ndarray:
        values = windows_of(block, "y_scaled", n_lags + n_forecasts)
        return np.append((values.T @ values).ravel(), len(values))

    def advance(sums: np.ndarray, weights: np.ndarray | None, memory: np.ndarray) -> Step:
        gram = sums[:-1].reshape(n_lags + n_forecasts, -1)
        lags = slice(n_lags - 1, None, -1)  # the latest value is lag 1
        found = [solve_min_norm(gram[lags, lags], gram[lags, n_lags + h])[0] for h in range(n_forecasts)]
        return Step(np.concatenate(found), sums[-1:], True, math.nan)

    fits = fit_by_passes(sample_blocks(normalized, n_lags, n_forecasts), add_up, advance, max_passes=1).where("memory[0] > 0")
    place = F.col("pos")
    return fits.select("series_id", F.posexplode("weights").alias("pos", "weight")).select(
        "series_id", (F.floor(place / n_lags) + 1).cast("int").alias("step"), (place % n_lags + 1).cast("int").alias("lag"), "weight")


def fit_lagged_regressors(samples: DataFrame, cov_windows: DataFrame, n_lags: int) -> DataFrame:
    """``series_id, step, input, lag, weight`` for target lags and every covariate window."""
    wins = (cov_windows.groupBy("series_id", "origin_ds")
            .agg(F.sort_array(F.collect_list(F.struct("name", "window"))).alias("cw")))
    names = cov_windows.select("series_id", "name").distinct().groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_names"))
    # An origin must have a window for every covariate of its series.
    rows = (samples.join(wins, ["series_id", "origin_ds"]).join(names, "series_id")
            .where(F.size("cw") == F.col("_names")))
    x = F.concat(F.reverse("lags"), F.flatten(F.transform("cw", lambda e: F.reverse(e["window"]))))
    label_type = "array<struct<input:string,lag:int>>"
    labels = F.concat(
        F.transform(F.sequence(F.lit(1), F.size("lags")), lambda i: F.struct(F.lit("y"), i)).cast(label_type),
        F.flatten(F.transform("cw", lambda e: F.transform(
            F.sequence(F.lit(1), F.size(e["window"])), lambda i: F.struct(e["name"], i)))).cast(label_type))
    d = (rows.select("series_id", x.alias("x"), labels.alias("labels"), F.posexplode("targets").alias("_h", "y"))
         .withColumn("step", (F.col("_h") + 1).cast("int")))
    fits = gram_fit(d, ["series_id", "step"])
    lab = d.groupBy("series_id", "step").agg(F.first("labels").alias("labels"))
    z = fits.join(lab, ["series_id", "step"]).select("series_id", "step", F.explode(F.arrays_zip("labels", "coef")).alias("e"))
    return z.select("series_id", "step", F.col("e.labels.input").alias("input"),
                    F.col("e.labels.lag").cast("int").alias("lag"), F.col("e.coef").alias("weight"))


# -- iterated fits -----------------------------------------------------------------

def _matrix(block: Block) -> np.ndarray:
    """The features of a block's rows, made on first use if the block doesn't hold them."""
    if "width" in block:
        return block["x"].reshape(-1, block["width"])
    if "x" not in block:
        t = block["t"][:, None]
        angle = 2 * math.pi * block["k"] * block["day"][:, None] / block["period"]
        waves = np.stack([np.sin(angle), np.cos(angle)], axis=2).reshape(len(t), -1)
        block["x"] = np.hstack([np.ones_like(t), t, np.maximum(t - block["changepoints"], 0), waves])
    return block["x"]


def _as_blocks(design: DataFrame, keys: list[str], *others: str) -> DataFrame:
    """Blocks of a design, or those of `decomposable_blocks` as they are."""
    return design if "changepoints" in design.columns else design_blocks(design, keys, *others)


def _keyed(fits: DataFrame, design: DataFrame, keys: list[str]) -> DataFrame:
    return fits if "changepoints" in design.columns else with_keys(fits, design, keys)


def robust_fit(design: DataFrame, keys: list[str], loss: str | Loss = "huber") -> DataFrame:
    """``keys, coef, loss, n`` minimising the mean ``loss`` of ``fitted - y`` per key.

    ``design`` is a table of features or a result of `decomposable_blocks`.
    ``loss`` is one of `LOSSES` by name, or any loss made by `loss_of`.
    """
    if isinstance(loss, str) and loss not in LOSSES:
        raise ValueError(f"unknown loss {loss!r}")
    chosen = LOSSES[loss] if isinstance(loss, str) else loss

    def add_up(block: Block, weights: np.ndarray | None) -> np.ndarray:
        gram, moments, total = loss_sums(_matrix(block), block["y"], weights, chosen)
        return np.concatenate([triangle(gram), moments, [total, len(block["y"])]])

    def advance(sums: np.ndarray, weights: np.ndarray | None, memory: np.ndarray) -> Step:
        return next_weights(sums, weights, sums[-1:], 1e-8)

    fits = fit_by_passes(_as_blocks(design, keys), add_up, advance, max_passes=100)
    return _keyed(fits, design, keys).select(
        *keys, F.col("weights").alias("coef"), "loss", F.col("memory")[0].cast("long").alias("n"))


def fit_multiplicative(design: DataFrame, n_trend_col: str = "n_trend") -> DataFrame:
    """``series_id, component, name, value`` of ``trend (1 + seasonality)``."""
    def parts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x, k = _matrix(block), 2 + len(block["changepoints"]) if "changepoints" in block else int(block[n_trend_col][0])
        return x[:, :k], x[:, k:], block["y"]

    fits = _keyed(fit_proportional(_as_blocks(design, KEY, n_trend_col), parts), design, KEY)
    return coefficient_rows(fits.withColumnRenamed("weights", "coef"), names_of(design))


def fit_decomposable(normalized: DataFrame, seasons: DataFrame, params: DataFrame, loss: str = "huber",
                     n_changepoints: int = 10, changepoints_range: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """Fit trend and seasonality per series; returns ``(model table, fit report)``.

    The model table has ``series_id, component, name, step, lag, value`` with
    'scale' rows from ``params``; the report has ``series_id, loss, n_rows``.
    """
    from tidecast.operators.predict import MODEL_COLUMNS, scale_rows
    design = decomposable_blocks(normalized, seasons, n_changepoints, changepoints_range)
    fits = stage(robust_fit(design, KEY, loss))
    coefs = coefficient_rows(fits, names_of(design)).select(
        "series_id", "component", "name", F.lit(None).cast("int").alias("step"),
        F.lit(None).cast("int").alias("lag"), "value")
    fitted = fits.select("series_id")
    model = coefs.unionByName(scale_rows(params.join(fitted, "series_id", "left_semi"))).select(*MODEL_COLUMNS)
    report = fits.select("series_id", "loss", F.col("n").alias("n_rows"))
    return model, report


def lag_importance(ar: DataFrame) -> DataFrame:
    """``series_id, lag, importance, signed_step1`` from AR weights."""
    g = ar.groupBy("series_id", "lag").agg(
        F.sum(F.abs("weight")).alias("_a"), F.max(F.when(F.col("step") == 1, F.col("weight"))).alias("signed_step1"))
    tot = g.groupBy("series_id").agg(F.sum("_a").alias("_t"))
    imp = F.when(F.col("_t") > 0, F.col("_a") / F.col("_t")).otherwise(F.lit(0.0))
    return g.join(tot, "series_id").select("series_id", "lag", imp.alias("importance"), "signed_step1")


def effect_weights(events: DataFrame, regressors: DataFrame, y_params: DataFrame) -> DataFrame:
    """``series_id, kind, name, weight, weight_y`` of event and covariate weights."""
    skip = ["intercept", "slope"]
    ev = (events.where(~F.col("feature").isin(skip)).join(y_params.select("series_id", "scale"), "series_id", "left")
          .select("series_id", F.lit("event").alias("kind"), F.col("feature").alias("name"), "weight",
                  (F.col("weight") * F.col("scale")).alias("weight_y")))
    rg = regressors.where(~F.col("feature").isin(skip)).select(
        "series_id", F.lit("regressor").alias("kind"), F.col("feature").alias("name"), "weight",
        F.lit(None).cast("double").alias("weight_y"))
    return ev.unionByName(rg)


def fit_history(design: DataFrame, loss: str = "huber", iters: int = 30) -> DataFrame:
    """``series_id, iteration, split, metric, value`` of the robust fit, with a holdout.

    ``design`` carries a ``role`` column ('train' or 'valid'), or is a result of `decomposable_blocks`
    with an array ``train`` that is 1 for rows to fit on and 0 for others. Iteration 0 is the least-squares fit.
    Metrics are the mean loss, absolute error and root of the squared error in scaled units. A
    series that has settled has no further iterations.
    """
    chosen = LOSSES[loss]

    def add_up(block: Block, weights: np.ndarray | None) -> np.ndarray:
        x, y, train = _matrix(block), block["y"], block["train"] > 0
        gram, moments, total = loss_sums(x[train], y[train], weights, chosen)
        miss = x @ weights - y if weights is not None else np.zeros(len(y))
        measured = [[chosen.value(e).sum(), np.abs(e).sum(), e @ e, len(e)] for e in (miss[train], miss[~train])]
        return np.concatenate([*measured, triangle(gram), moments, [total, train.sum()]])

    def advance(sums: np.ndarray, weights: np.ndarray | None, memory: np.ndarray) -> Step:
        step = next_weights(sums[8:], weights, memory, 1e-8)
        seen = memory if weights is None else np.concatenate([memory, sums[:8]])
        return step._replace(memory=seen, done=step.done or len(seen) > 8 * iters)

    tagged = design if "train" in design.columns else design.withColumn("train", (F.col("role") == "train").cast("double"))
    fits = _keyed(fit_by_passes(_as_blocks(tagged, KEY, "train"), add_up, advance, iters + 2), design, KEY)
    rounds = F.transform(F.sequence(F.lit(0), (F.size("memory") / 8).cast("int") - 1), lambda i: F.struct(
        i.alias("iteration"), F.slice("memory", 8 * i + 1, 8).alias("m")))
    each = fits.where(F.size("memory") > 0).select("series_id", F.inline(rounds))
    entries = [("train", "RegLoss", F.lit(0.0))]
    for split, at in (("train", 0), ("valid", 4)):
        count = F.col("m")[at + 3]
        entries += [(split, "Loss", F.try_divide(F.col("m")[at], count)), (split, "MAE", F.try_divide(F.col("m")[at + 1], count)),
                    (split, "RMSE", F.sqrt(F.try_divide(F.col("m")[at + 2], count)))]
    table = F.array(*(F.struct(F.lit(s).alias("split"), F.lit(m).alias("metric"), v.alias("value")) for s, m, v in entries))
    return each.select("series_id", "iteration", F.inline(table)).where("value is not null")
