"""Scoring forecasts against actuals.

Forecast rows are matched to the resampled actual at their exact target time,
then scored per run. The benchmark metrics (sMAPE, MASE, under/over-forecast
shares and accuracies) are computed per forecast origin first and then
averaged over origins, which is why they take two aggregation levels; both are
partial-aggregated hash aggregates keyed by run (and origin), so a large run
never needs to sit in one task.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.plans.ordered import nearest_observed, row_index

RUN = ["run_id"]
ORIGIN = ["run_id", "origin_ds"]


def forecast_by_origin(forecasts: DataFrame, resampled: DataFrame) -> DataFrame:
    """Each forecast row beside the actual at its target time, with the residual."""
    actual = resampled.select("series_id", "ds", "y")
    yhat = F.when(~F.isnan("yhat"), F.col("yhat"))
    return (forecasts.join(actual, ["series_id", "ds"], "left")
            .select("fc_id", "run_id", "model", "series_id", "origin_ds", "step", "ds",
                    yhat.alias("yhat"), "y", (yhat - F.col("y")).alias("residual")))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def scored(c: DataFrame) -> Column:
    """Rows with finite actual and forecast."""
    return _finite(F.col("y")) & _finite(F.col("yhat"))


def error_metrics(fbo: DataFrame) -> DataFrame:
    """MAE and MSE per run over scored rows, with scored and unscored counts."""
    ok = scored(fbo)
    e = F.when(ok, F.col("yhat") - F.col("y"))
    return fbo.groupBy("run_id", "series_id", "model").agg(
        F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
        F.count_if(ok).alias("n_scored"), F.count_if(~ok).alias("n_unscored"))


def metrics_by_step(fbo: DataFrame) -> DataFrame:
    """MAE and MSE per run and step, plus a total row per run with step null."""
    ok = scored(fbo)
    e = F.when(ok, F.col("yhat") - F.col("y"))
    g = (fbo.rollup("run_id", "step")
         .agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
              F.count_if(ok).alias("n_scored"), F.grouping("step").alias("_total"))
         .where(F.col("run_id").isNotNull()))
    name = F.when(F.col("_total") == 1, F.lit("MAE")).otherwise(F.concat(F.lit("MAE-"), F.col("step").cast("string")))
    return g.select("run_id", "step", name.alias("metric_name"), "mae", "mse", "n_scored")


def _with_rows(fbo: DataFrame) -> DataFrame:
    return fbo.where(F.col("y").isNotNull() & F.col("yhat").isNotNull())


def smape_scores(fbo: DataFrame) -> DataFrame:
    """200 * mean |y - yhat| / |y + yhat| per origin, averaged over defined origins."""
    per = _with_rows(fbo).groupBy(*ORIGIN).agg(
        F.count_if(F.col("y") + F.col("yhat") == 0).alias("_bad"),
        F.avg(F.try_divide(F.abs(F.col("y") - F.col("yhat")), F.abs(F.col("y") + F.col("yhat")))).alias("_m"))
    s = F.when(F.col("_bad") == 0, 200.0 * F.col("_m"))
    return per.withColumn("s", s).groupBy("run_id").agg(
        F.avg("s").alias("smape"), F.count(F.lit(1)).alias("n_origins"),
        F.count_if(F.col("s").isNull()).alias("n_undefined"))


def previous_actual(targets: DataFrame, resampled: DataFrame) -> DataFrame:
    """For each distinct ``(series_id, ds)`` target, the resampled y just before it.

    An as-of lookup with no distance limit: targets and actuals are numbered
    together by time (a target sorts before an actual at the same time) and the
    nearest earlier actual is found with :func:`nearest_observed`.
    """
    t = targets.select("series_id", "ds").distinct().select(
        "series_id", "ds", F.lit(0).alias("_kind"), F.lit(None).cast("struct<y:double>").alias("_act"))
    a = resampled.select("series_id", "ds", F.lit(1).alias("_kind"), F.struct("y").alias("_act"))
    both = row_index(t.unionByName(a), ["series_id"], tiebreak=("_kind",))
    near = nearest_observed(both, ["series_id"], "_act")
    return (near.where(F.col("_kind") == 0)
            .select("series_id", "ds", F.col("prev_val")["y"].alias("naive"),
                    F.col("prev_idx").isNotNull().alias("has_prev")))


def mase_scores(fbo: DataFrame, resampled: DataFrame) -> DataFrame:
    """Mean |y - yhat| over mean |y - naive| per origin, averaged over defined origins."""
    rows = _with_rows(fbo)
    naive = previous_actual(rows, resampled)
    r = rows.join(naive, ["series_id", "ds"]).where(F.col("naive").isNotNull())
    per = r.groupBy(*ORIGIN).agg(
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("_num"),
        F.avg(F.abs(F.col("y") - F.col("naive"))).alias("_den"))
    m = F.when(F.col("_den") != 0, F.col("_num") / F.col("_den"))
    return per.withColumn("m", m).groupBy("run_id").agg(
        F.avg("m").alias("mase"), F.count(F.lit(1)).alias("n_origins"),
        F.count_if(F.col("m").isNull()).alias("n_undefined"))


def estimation_shares(fbo: DataFrame) -> DataFrame:
    """Shares of under- and over-forecast targets per origin, averaged over origins."""
    per = _with_rows(fbo).groupBy(*ORIGIN).agg(
        F.avg((F.col("y") > F.col("yhat")).cast("double")).alias("_u"),
        F.avg((F.col("y") < F.col("yhat")).cast("double")).alias("_o"))
    return per.groupBy("run_id").agg(F.avg("_u").alias("mues"), F.avg("_o").alias("moes"),
                                     F.count(F.lit(1)).alias("n_origins"))


def accuracy_shares(fbo: DataFrame) -> DataFrame:
    """Mean relative error among under- and among over-forecast targets, per origin."""
    y, yh = F.col("y"), F.col("yhat")
    rel = F.abs(y - yh) / F.abs(y)

    def share(side: Column) -> tuple[Column, Column, Column]:
        return (F.count_if(side & (y == 0)), F.count_if(side), F.avg(F.when(side & (y != 0), rel)))

    ub, un, ua = share(y > yh)
    ob, on, oa = share(y < yh)
    per = _with_rows(fbo).groupBy(*ORIGIN).agg(
        ub.alias("_ub"), un.alias("_un"), ua.alias("_ua"), ob.alias("_ob"), on.alias("_on"), oa.alias("_oa"))
    muas = F.when(F.col("_ub") > 0, F.lit(None)).when(F.col("_un") == 0, F.lit(0.0)).otherwise(F.col("_ua"))
    moas = F.when(F.col("_ob") > 0, F.lit(None)).when(F.col("_on") == 0, F.lit(0.0)).otherwise(F.col("_oa"))
    per = per.select("run_id", muas.cast("double").alias("muas"), moas.cast("double").alias("moas"))
    return per.groupBy("run_id").agg(
        F.avg("muas").alias("muas"), F.avg("moas").alias("moas"),
        (F.count_if(F.col("muas").isNull()) + F.count_if(F.col("moas").isNull())).alias("n_undefined"))


def huber(e: Column, delta: float = 1.0) -> Column:
    """Huber loss with threshold ``delta``: e^2/2 inside, |e| - delta/2 outside."""
    a = F.abs(e)
    return F.when(a <= delta, 0.5 * e * e).otherwise(delta * (a - 0.5 * delta))


def under_weighted_huber(y: Column, yhat: Column, scale: Column) -> Column:
    """Huber loss of the scaled error, weighted 1.25 when the forecast is too low."""
    e = (yhat - y) / scale
    h = huber(e)
    return F.when(yhat < y, 1.25 * h).otherwise(h)


def loss_metric(fbo: DataFrame, y_params: DataFrame) -> DataFrame:
    """Mean Huber loss of the error in each series' scaled units, per run."""
    r = fbo.where(scored(fbo)).join(y_params.select("series_id", "scale"), "series_id")
    e = (F.col("yhat") - F.col("y")) / F.col("scale")
    return r.groupBy("run_id").agg(F.avg(huber(e)).alias("huber"), F.count(F.lit(1)).alias("n_scored"))


def custom_metric(fbo: DataFrame, y_params: DataFrame,
                  loss: Callable[[Column, Column, Column], Column] = under_weighted_huber) -> DataFrame:
    """Mean of a user-given per-row loss ``loss(y, yhat, scale)`` per run.

    The loss is an ordinary column expression, so it runs in generated code.
    """
    r = fbo.where(scored(fbo)).join(y_params.select("series_id", "scale"), "series_id")
    return r.groupBy("run_id").agg(F.avg(loss(F.col("y"), F.col("yhat"), F.col("scale"))).alias("value"),
                                   F.count(F.lit(1)).alias("n_scored"))


def forecast_scorecard(fbo: DataFrame, resampled: DataFrame, registry: DataFrame) -> DataFrame:
    """Long table of all eight metrics per run: ``run_id, model, series_id, usecase, metric, value``."""
    runs = fbo.select("run_id", "model", "series_id").distinct()
    em = error_metrics(fbo).select("run_id", "mae", "mse")
    parts = [em, smape_scores(fbo).select("run_id", "smape"),
             mase_scores(fbo, resampled).select("run_id", "mase"),
             estimation_shares(fbo).select("run_id", "mues", "moes"),
             accuracy_shares(fbo).select("run_id", "muas", "moas")]
    wide = runs
    for p in parts:
        wide = wide.join(p, "run_id", "left")
    metrics = ["mae", "mse", "smape", "mase", "mues", "moes", "muas", "moas"]
    long = wide.unpivot(["run_id", "model", "series_id"], metrics, "metric", "value")
    return (long.join(registry.select("series_id", "usecase"), "series_id", "left")
            .select("run_id", "model", "series_id", "usecase", "metric", "value"))


def _pick(entries: Column, i: Column) -> Column:
    """Value of the entry whose key ``k`` equals ``i`` in an array of ``(k, v)``; null if none."""
    return F.try_element_at(F.filter(entries, lambda e: e["k"] == i), F.lit(1))["v"]


def forecast_wide(fbo: DataFrame) -> DataFrame:
    """Per run and target time, the forecasts made 1..H steps earlier as arrays."""
    h = fbo.groupBy("run_id").agg(F.max("step").alias("_h"))
    g = fbo.groupBy("run_id", "series_id", "ds").agg(
        F.first("y", ignorenulls=True).alias("y"),
        F.collect_list(F.struct(F.col("step").alias("k"), F.col("yhat").alias("v"))).alias("_m"))
    arr = F.transform(F.sequence(F.lit(1), F.col("_h")), lambda i: _pick(F.col("_m"), i))
    out = g.join(h, "run_id").withColumn("yhat", arr)
    return out.select("run_id", "series_id", "ds", "y", "yhat",
                      F.transform("yhat", lambda v: v - F.col("y")).alias("residual"))


def latest_forecasts(forecasts: DataFrame, n_last: int = 1) -> DataFrame:
    """Forecast paths of the ``n_last`` newest origins of each run, side by side."""
    origins = forecasts.select("run_id", "origin_ds").distinct()
    rank = F.dense_rank().over(Window.partitionBy("run_id").orderBy(F.col("origin_ds").desc()))
    kept = origins.withColumn("_r", rank).where(F.col("_r") <= n_last)
    g = (forecasts.join(kept, ["run_id", "origin_ds"])
         .groupBy("run_id", "series_id", "ds")
         .agg(F.collect_list(F.struct(F.col("_r").alias("k"), F.col("yhat").alias("v"))).alias("_m")))
    arr = F.transform(F.sequence(F.lit(1), F.lit(n_last)), lambda i: _pick(F.col("_m"), i))
    return g.select("run_id", "series_id", "ds", arr.alias("yhat"))


def merged_scores(scorecard: DataFrame, forecasts: DataFrame, published: DataFrame) -> DataFrame:
    """One score per ``label`` and ``series_file``: the newest run's, else the published one.

    Of runs with the same label the one created last counts, ties by the largest id; of repeated
    published scores the one with the largest id. ``origin`` says where a value comes from.
    """
    runs = forecasts.groupBy("run_id").agg(F.max("created_at").alias("created_at"), F.max("step").alias("steps"))
    method = F.when(F.col("steps") == 1, "1step").otherwise("multistep")
    new = (scorecard.where(F.col("metric").isin("smape", "mase", "mues", "moes", "muas", "moas") & F.col("value").isNotNull())
           .join(runs, "run_id")
           .groupBy(F.concat_ws("_", "metric", "model", method).alias("label"), F.concat("series_id", F.lit(".csv")).alias("series_file"))
           .agg(F.max_by(F.struct("value"), F.struct("created_at", "run_id")).alias("new")))
    old = published.groupBy("label", "series_file").agg(F.max_by(F.struct("value"), "score_id").alias("old"))
    is_new = F.col("new").isNotNull()
    return old.join(new, ["label", "series_file"], "full").select(
        "label", "series_file", F.when(is_new, F.col("new.value")).otherwise(F.col("old.value")).alias("value"),
        F.when(is_new, "new").otherwise("published").alias("origin"))


def best_forecasts(fbo: DataFrame, resampled: DataFrame) -> DataFrame:
    """The winning run's forecasts for times after each series' last actual value.

    Runs of a series are compared by mean absolute error on the origins and steps that every
    scored run of the series has; ties go to the smallest run id. Of forecasts for the same time
    the one of the latest origin counts.
    """
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    rows = (fbo.groupBy("series_id", "run_id", "origin_ds", "step")
            .agg(F.max_by(F.struct("fc_id", "model", "ds", "y", "yhat"), "fc_id").alias("r")).select("series_id", "run_id", "origin_ds", "step", "r.*"))
    scored = rows.where(finite("y") & finite("yhat"))
    n_runs = scored.select("series_id", "run_id").distinct().groupBy("series_id").agg(F.count("*").alias("n_runs"))
    common = (scored.groupBy("series_id", "origin_ds", "step").agg(F.count("*").alias("n"))
              .join(n_runs, "series_id").where("n = n_runs").select("series_id", "origin_ds", "step"))
    winners = (scored.join(common, ["series_id", "origin_ds", "step"]).groupBy("series_id", "run_id")
               .agg(F.avg(F.abs(F.col("yhat") - F.col("y"))).alias("mae"), F.count("*").alias("n_common"))
               .groupBy("series_id").agg(F.min(F.struct("mae", "run_id", "n_common")).alias("w")).select("series_id", "w.*"))
    last = resampled.where(F.col("y").isNotNull()).groupBy("series_id").agg(F.max("ds").alias("last_ds"))
    ahead = rows.where(finite("yhat")).join(winners, ["series_id", "run_id"]).join(last, "series_id").where("ds > last_ds")
    return (ahead.groupBy("series_id", "ds").agg(F.max_by(F.struct("run_id", "model", "origin_ds", "yhat", "mae", "n_common"), F.struct("origin_ds", "fc_id")).alias("f"))
            .select("series_id", "ds", "f.*"))
