"""Ready-made jobs over a folder of the service's raw tables.

Each function takes ``(spark, data_dir)`` plus optional parameters and returns
a DataFrame; no data rows are collected to the driver (only small configuration
values such as event names or distinct lag settings). They chain the operators of
the library the way a nightly pipeline would: raw readings -> clean readings ->
resampled series -> prepared model input -> features, fits and scores.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import backtest as bt
from tidecast.operators import catalog as cat
from tidecast.operators import features as feat
from tidecast.operators import holidays as hol
from tidecast.operators import joint as jt
from tidecast.operators import models as mdl
from tidecast.operators import predict as pred
from tidecast.operators import recovery as rec
from tidecast.operators import splits as sp
from tidecast.operators import windows as win
from tidecast.operators import prepare as prep
from tidecast.operators import scaling as sc
from tidecast.operators import scoring as score
from tidecast.operators import selection as sel
from tidecast.operators import tuning as tune
from tidecast.functions.timecols import to_micros
from tidecast.plans.losses import SQUARED, Loss
from tidecast.session import ensure_utc, scratch_path, stage
from tidecast.sources.stored import add_run, read_newest
from tidecast.sources.tables import table_path
from tidecast.streaming import hourly as hr
from tidecast.streaming import ingest as sing
from tidecast.sources import readings as rd
from tidecast.sources.tables import Tables


class Source:
    """The raw tables of one folder and the cleaned views derived from them.

    Clean readings, resampled series, prepared input and scaling parameters
    are each computed once per job and staged (see :func:`stage`), so later
    steps reuse them instead of re-deriving them from raw readings.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = ensure_utc(spark)
        self.t = Tables(spark, data_dir)
        self._staged: dict = {}
        self._lock = threading.RLock()

    def _once(self, key, build):
        with self._lock:
            if key not in self._staged:
                self._staged[key] = stage(build())
            return self._staged[key]

    @property
    def registry(self) -> DataFrame:
        return self.t.series_registry

    def clean(self) -> DataFrame:
        return self._once("clean", lambda: rd.clean_readings(self.t.readings, self.registry))

    def periods_of_readings(self) -> DataFrame:
        """The clean readings summed up per grid period."""
        return self._once("periods", lambda: prep.period_values(rd.clean_readings(self.t.readings, self.registry, by_period=True)))

    def resampled(self) -> DataFrame:
        return prep.on_grid(self.periods_of_readings())

    def grid(self) -> DataFrame:
        return self._once("grid", lambda: prep.grid_frame(self.resampled(), self.registry))

    def _prepared_and_left_out(self, n_lags: int) -> tuple[DataFrame, DataFrame]:
        # The missing-data policy only distinguishes models with and without lags.
        key = "prepared", n_lags > 0
        with self._lock:
            if key not in self._staged:
                prepared, left_out = prep.prepare_frame(self.periods_of_readings(), self.registry, n_lags)
                self._staged[key] = stage(prepared), left_out
            return self._staged[key]

    def prepared(self, n_lags: int = 0) -> DataFrame:
        return self._prepared_and_left_out(n_lags)[0]

    def left_out(self, n_lags: int = 0) -> DataFrame:
        """``series_id, reason`` of registered series that can't be prepared."""
        return self._prepared_and_left_out(n_lags)[1]

    def holidays(self) -> DataFrame:
        """Named public holidays per registered country for every year the readings touch."""
        years = hol.series_country_years(self.clean(), self.registry).select("country", "year").distinct()
        return hol.holiday_calendar(years, self.t.holiday_rules)

    def params(self) -> DataFrame:
        """Scaling parameters fitted on the lag-free prepared series."""
        return self._once("params", lambda: sc.scaling_params(self.prepared(0)))

    def normalized(self, n_lags: int = 0) -> DataFrame:
        return sc.normalize(self.prepared(n_lags), self.params())

    def fbo(self) -> DataFrame:
        return score.forecast_by_origin(self.t.external_forecasts, self.resampled())

    def periods(self) -> DataFrame:
        return cat.period_catalog_long(self.registry, self.t.period_catalog)


def _written(df: DataFrame, folder: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Adds a result to a table of ``folder``, which `read_newest` reads, and returns this result."""
    return add_run(df, os.path.join(folder, name), partition_by)


# -- readings ---------------------------------------------------------------

def coerce_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw reading typed, nothing dropped."""
    return rd.coerce_readings(Source(spark, data_dir).t.readings)


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings that ingestion rejects, with the first reason."""
    s = Source(spark, data_dir)
    return rd.quarantine_readings(s.t.readings, s.registry)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings, one per series and time, latest arrival kept."""
    return Source(spark, data_dir).clean().select(*rd.CLEAN_COLUMNS)


def validate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and counts of every registered series."""
    s = Source(spark, data_dir)
    return prep.validate_series(s.clean(), s.registry)


# -- series preparation -------------------------------------------------------

def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings averaged onto each series' declared grid."""
    return Source(spark, data_dir).resampled()


def complete_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid point of every series, with added points marked."""
    return Source(spark, data_dir).grid().select("series_id", "ds", "y", "is_added")


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed grids with short gaps filled."""
    return prep.impute_missing(Source(spark, data_dir).grid())


def drop_missing_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resampled rows that hold a target value."""
    return prep.drop_missing_target(Source(spark, data_dir).resampled())


def prepare_series(spark: SparkSession, data_dir: str, n_lags: int = 0) -> DataFrame:
    """Gap-free model input per series under the missing-data policy."""
    return Source(spark, data_dir).prepared(n_lags).select("series_id", "ds", "y", "imputed")


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series counts of added, imputed and still-missing grid points."""
    return prep.gap_report(Source(spark, data_dir).grid())


def index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows numbered by time from zero."""
    return prep.index_series(Source(spark, data_dir).prepared(0))


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous actual as the forecast of every prepared row."""
    return prep.naive_forecast(Source(spark, data_dir).prepared(0))


# -- scaling ------------------------------------------------------------------

def scaling_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time scale and automatic target scaling per series."""
    return Source(spark, data_dir).params()


def scaling_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target scaling parameters under each named method."""
    return sc.scaling_methods(Source(spark, data_dir).prepared(0))


def normalize_series(spark: SparkSession, data_dir: str, n_lags: int = 0) -> DataFrame:
    """Prepared series with model time ``t`` and scaled target."""
    return Source(spark, data_dir).normalized(n_lags).select("series_id", "ds", "t", "y_scaled")


# -- scoring external forecasts ---------------------------------------------

def forecast_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted forecasts beside the actual at their target time."""
    return Source(spark, data_dir).fbo()


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and MSE per forecast run."""
    return score.error_metrics(Source(spark, data_dir).fbo())


def metrics_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and MSE per run and step, with a total row per run."""
    return score.metrics_by_step(Source(spark, data_dir).fbo())


def smape_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-averaged sMAPE per run."""
    return score.smape_scores(Source(spark, data_dir).fbo())


def mase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-averaged error relative to the previous-value forecast per run."""
    s = Source(spark, data_dir)
    return score.mase_scores(s.fbo(), s.resampled())


def estimation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of under- and over-forecast targets per run."""
    return score.estimation_shares(Source(spark, data_dir).fbo())


def accuracy_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative errors among under- and over-forecast targets per run."""
    return score.accuracy_shares(Source(spark, data_dir).fbo())


def _y_params(s: Source) -> DataFrame:
    return s.params().where(F.col("column") == "y")


def loss_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Huber loss in scaled units per run."""
    s = Source(spark, data_dir)
    return score.loss_metric(s.fbo(), _y_params(s))


def custom_metric(spark: SparkSession, data_dir: str, loss=score.under_weighted_huber) -> DataFrame:
    """Mean of a user-given per-row loss per run."""
    s = Source(spark, data_dir)
    return score.custom_metric(s.fbo(), _y_params(s), loss)


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight metrics of every run in one long table."""
    s = Source(spark, data_dir)
    return score.forecast_scorecard(s.fbo(), s.resampled(), s.registry)


def write_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Published scores, with those of the submitted forecast runs merged in.

    Adds them to the table ``scores`` of ``out_dir``, divided by method and use case. By default that is
    a new folder in the shared scratch space.
    """
    s = Source(spark, data_dir)
    merged = score.merged_scores(forecast_scorecard(spark, data_dir), s.t.external_forecasts, s.t.published_scores)
    parts = merged.withColumns({"method": F.element_at(F.split("label", "_"), -1), "usecase": F.regexp_extract("series_file", r"^(.*)_", 1)})
    return _written(parts, out_dir or scratch_path(spark, "scores"), "scores", ("method", "usecase")).select(merged.columns)


def best_forecasts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts after the last reading of each series, from the run that did best so far.

    Adds them to the table ``best_forecasts`` of ``out_dir``, by default a new folder in the shared scratch space.
    """
    s = Source(spark, data_dir)
    return _written(score.best_forecasts(s.fbo(), s.resampled()), out_dir or scratch_path(spark, "best"), "best_forecasts")


def forecast_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts aligned to target time, one array element per step."""
    return score.forecast_wide(Source(spark, data_dir).fbo())


def latest_forecasts(spark: SparkSession, data_dir: str, n_last: int = 1) -> DataFrame:
    """Paths of the newest origins of each run side by side."""
    return score.latest_forecasts(Source(spark, data_dir).t.external_forecasts, n_last)


# -- catalogue and benchmark settings ------------------------------------------

def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published benchmark scores with their labels split."""
    return cat.read_scores(Source(spark, data_dir).t.published_scores)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean published score per metric, method, use case and model."""
    return cat.leaderboard(cat.read_scores(Source(spark, data_dir).t.published_scores))


def series_collection(spark: SparkSession, data_dir: str, usecase: str = "human") -> DataFrame:
    """Series of one use case with their numbers."""
    return cat.series_collection(Source(spark, data_dir).registry, usecase)


def first_n_series(spark: SparkSession, data_dir: str, usecase: str = "human", n: int = 10) -> DataFrame:
    """The first ``n`` series of a use case by number."""
    return cat.first_n_series(Source(spark, data_dir).registry, usecase, n)


def period_catalog_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered series' seasonal period."""
    return Source(spark, data_dir).periods()


def series_settings(spark: SparkSession, data_dir: str, method: str = "onestep") -> DataFrame:
    """Benchmark lag count, horizon and frequency per series."""
    s = Source(spark, data_dir)
    return cat.series_settings(s.periods(), s.resampled(), method)


# -- features -----------------------------------------------------------------

def detect_seasonalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatically enabled seasonalities per series."""
    return feat.detect_seasonalities(Source(spark, data_dir).prepared(0))


def fourier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine terms of every enabled seasonality per row."""
    p = Source(spark, data_dir).prepared(0)
    return feat.fourier_features(p, feat.detect_seasonalities(p))


def changepoint_features(spark: SparkSession, data_dir: str, n_changepoints: int = 10,
                         changepoints_range: float = 0.9) -> DataFrame:
    """Hinge terms and trend segment per row in scaled time."""
    return feat.changepoint_features(Source(spark, data_dir).normalized(0), n_changepoints, changepoints_range)


def attach_events(spark: SparkSession, data_dir: str, events: list[str] | None = None) -> DataFrame:
    """Flags of registered calendar events per row."""
    s = Source(spark, data_dir)
    return feat.attach_events(s.prepared(0), s.registry, s.t.calendar_events, events)


def event_windows(spark: SparkSession, data_dir: str, lower_window: int = -1, upper_window: int = 1) -> DataFrame:
    """Event flags spread over neighbouring rows, one feature per offset."""
    s = Source(spark, data_dir)
    flagged = feat.event_flags(s.prepared(0), s.registry, s.t.calendar_events)
    return feat.event_windows(flagged, lower_window, upper_window)


def attach_future_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest covariate values per row and covariate name."""
    s = Source(spark, data_dir)
    return feat.attach_future_regressors(s.prepared(0), s.t.covariates)


def rolling_mean_regressor(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Trailing and centred moving averages per row."""
    return feat.rolling_mean_regressor(Source(spark, data_dir).prepared(0), windows)


# -- windows --------------------------------------------------------------------

def lag_windows(spark: SparkSession, data_dir: str, n_lags: int = 10) -> DataFrame:
    """The last scaled targets of each origin, oldest first."""
    return win.lag_windows(Source(spark, data_dir).normalized(n_lags), n_lags)


def horizon_windows(spark: SparkSession, data_dir: str, n_lags: int = 10, n_forecasts: int = 5) -> DataFrame:
    """The next scaled targets and their times after each origin."""
    return (win.horizon_windows(Source(spark, data_dir).normalized(n_lags), n_lags, n_forecasts)
            .drop("idx"))


def supervised_samples(spark: SparkSession, data_dir: str, n_lags: int = 10, n_forecasts: int = 5) -> DataFrame:
    """One sample per origin: lags, targets and target times."""
    return (win.supervised_samples(Source(spark, data_dir).normalized(n_lags), n_lags, n_forecasts)
            .drop("target_ds", "last"))


def covariate_windows(spark: SparkSession, data_dir: str, n_lags: int = 10,
                      only_last_value: bool = False) -> DataFrame:
    """Past scaled values of every covariate per origin."""
    s = Source(spark, data_dir)
    prepared = s.prepared(n_lags)
    att = win.scaled_covariates(feat.attach_future_regressors(prepared, s.t.covariates))
    idx = sp.numbered(prepared).select("series_id", "ds", "idx")
    return win.covariate_windows(att, idx, n_lags, only_last_value).drop("idx")


# -- splits and frames -------------------------------------------------------------

def history_tail(spark: SparkSession, data_dir: str, n_lags: int = 10, n_historic: int | str = 0) -> DataFrame:
    """The rows a forecast needs as history."""
    return sp.history_tail(Source(spark, data_dir).prepared(n_lags), n_lags, n_historic)


def holdout_split(spark: SparkSession, data_dir: str, n_lags: int = 0, n_forecasts: int = 1,
                  valid_p: float = 0.2) -> DataFrame:
    """Training and holdout rows that share no targets."""
    return sp.holdout_split(Source(spark, data_dir).prepared(n_lags), n_lags, n_forecasts, valid_p)


def cv_folds(spark: SparkSession, data_dir: str, n_lags: int = 0, n_forecasts: int = 1, k: int = 5,
             fold_pct: float = 0.1, fold_overlap_pct: float = 0.5) -> DataFrame:
    """Expanding-window cross-validation folds."""
    return sp.cv_folds(Source(spark, data_dir).prepared(n_lags), n_lags, n_forecasts, k, fold_pct, fold_overlap_pct)


def cutoff_split(spark: SparkSession, data_dir: str, valid_p: float = 0.2) -> DataFrame:
    """A single time cut per series."""
    return sp.cutoff_split(Source(spark, data_dir).prepared(0), valid_p)


def future_dates(spark: SparkSession, data_dir: str, periods: int = 1) -> DataFrame:
    """The next grid points after each series' last time."""
    s = Source(spark, data_dir)
    return sp.future_dates(s.prepared(0), s.registry, periods)


def future_frame(spark: SparkSession, data_dir: str, n_lags: int = 0, n_forecasts: int = 1, periods: int = 1,
                 n_historic: int | str = 0) -> DataFrame:
    """History tail followed by future rows with their known covariates."""
    s = Source(spark, data_dir)
    return sp.future_frame(s.prepared(n_lags), s.registry, s.t.covariates, n_lags, n_forecasts, periods, n_historic)


# -- model fits -------------------------------------------------------------------

def fit_linear_trend(spark: SparkSession, data_dir: str, growth: str = "linear") -> DataFrame:
    """Level and slope per series by least squares."""
    return mdl.fit_linear_trend(Source(spark, data_dir).normalized(0), growth)


def fit_piecewise_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous piecewise-linear trend per series."""
    return mdl.fit_piecewise_trend(Source(spark, data_dir).normalized(0))


def fit_discontinuous_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own level and slope per trend segment."""
    norm = Source(spark, data_dir).normalized(0)
    return mdl.fit_discontinuous_trend(feat.changepoint_features(norm), norm)


def _seasons(s: Source) -> DataFrame:
    return s._once("seasons", lambda: feat.detect_seasonalities(s.prepared(0)))


def fit_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourier weights with a linear trend per series."""
    s = Source(spark, data_dir)
    return mdl.fit_seasonality(s.normalized(0), _seasons(s))


def fit_event_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weight per event and window offset, with a linear trend."""
    return _event_effects(Source(spark, data_dir))


def _event_effects(s: Source) -> DataFrame:
    flagged = feat.event_flags(s.prepared(0), s.registry, s.t.calendar_events)
    return mdl.fit_with_features(s.normalized(0), feat.event_window_lists(flagged), "feature", "value")


def _scaled_regressors(s: Source) -> DataFrame:
    return win.scaled_covariates(feat.attach_future_regressors(s.prepared(0), s.t.covariates))


def fit_future_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weight per covariate at target time, with a linear trend."""
    return _regressor_effects(Source(spark, data_dir))


def _regressor_effects(s: Source) -> DataFrame:
    out = mdl.fit_with_features(s.normalized(0), _scaled_regressors(s), "name", "value", drop_incomplete=True)
    return out.select("series_id", F.col("feature").alias("name"), "weight")


def fit_autoregression(spark: SparkSession, data_dir: str, n_lags: int = 10, n_forecasts: int = 1) -> DataFrame:
    """Direct multi-step AR weights per series, step and lag."""
    return mdl.fit_autoregression(Source(spark, data_dir).normalized(n_lags), n_lags, n_forecasts)


def fit_lagged_regressors(spark: SparkSession, data_dir: str, n_lags: int = 10, n_forecasts: int = 1,
                          only_last_value: bool = False) -> DataFrame:
    """Per-step weights on target lags and past covariate windows."""
    s = Source(spark, data_dir)
    samples = win.supervised_samples(s.normalized(n_lags), n_lags, n_forecasts)
    prepared = s.prepared(n_lags)
    att = win.scaled_covariates(feat.attach_future_regressors(prepared, s.t.covariates))
    idx = sp.numbered(prepared).select("series_id", "ds", "idx")
    cw = win.covariate_windows(att, idx, n_lags, only_last_value)
    return mdl.fit_lagged_regressors(samples, cw, n_lags)


def fit_multiplicative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonality as a fraction of a piecewise-linear trend."""
    s = Source(spark, data_dir)
    return mdl.fit_multiplicative(mdl.decomposable_blocks(s.normalized(0), _seasons(s)))


def _robust(spark: SparkSession, data_dir: str, loss: str | Loss) -> DataFrame:
    s = Source(spark, data_dir)
    design = mdl.decomposable_blocks(s.normalized(0), _seasons(s))
    fits = stage(mdl.robust_fit(design, ["series_id"], loss))
    coefs = mdl.coefficient_rows(fits, mdl.names_of(design))
    lossrow = fits.select("series_id", F.lit("fit").alias("component"), F.lit("loss").alias("name"),
                          F.col("loss").alias("value"))
    return coefs.unionByName(lossrow)


def fit_robust(spark: SparkSession, data_dir: str, loss: str = "huber") -> DataFrame:
    """Trend and seasonality under Huber, absolute or squared loss."""
    return _robust(spark, data_dir, loss)


def fit_custom_loss(spark: SparkSession, data_dir: str, loss: str | Loss = "under_weighted_huber") -> DataFrame:
    """Trend and seasonality under any loss of the miss, made by `tidecast.plans.losses.loss_of`.

    By default misses below the actual value cost a quarter more than others.
    """
    return _robust(spark, data_dir, loss)


def _model(s: Source, loss: str = "huber") -> tuple[DataFrame, DataFrame]:
    key = ("model", loss)
    if key not in s._staged:
        model, report = mdl.fit_decomposable(s.normalized(0), _seasons(s), s.params(), loss)
        s._staged[key] = (stage(model), report)
    return s._staged[key]


def fit_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The decomposable model of every series with default settings, as a long table.

    Adds it to the table ``models`` of ``out_dir``, and the series that can't be fitted, with a reason, to
    ``not_fitted``. By default that is a new folder in the shared scratch space.
    """
    s = Source(spark, data_dir)
    folder = out_dir or scratch_path(spark, "models")
    _written(s.left_out(), folder, "not_fitted")
    return _written(_model(s)[0], folder, "models")


def forecast_future(spark: SparkSession, data_dir: str, periods: int = 1, models: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Next ``periods`` grid points of every fitted series, in original units.

    ``models`` names a folder that `fit_model` wrote to; without it the models are fitted first. Adds the
    forecasts to the table ``forecasts`` of ``out_dir``, by default a new folder in the shared scratch space.
    """
    s = Source(spark, data_dir)
    model = read_newest(spark, os.path.join(models, "models")) if models else _model(s)[0]
    dates = sp.future_dates(s.prepared(0), s.registry, periods)
    f = pred.forecast(dates.select("series_id", "ds"), model)
    found = dates.join(f, ["series_id", "ds"]).select("series_id", "step", "ds", "yhat", "trend")
    return _written(found, out_dir or scratch_path(spark, "forecasts"), "forecasts")


def _eval_dates(s: Source, periods: int = 30) -> DataFrame:
    grid = s.grid().select("series_id", "ds")
    fut = sp.future_dates(s.prepared(0), s.registry, periods).select("series_id", "ds")
    return grid.unionByName(fut).distinct()


def predict_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted trend on the grid and 30 future points."""
    s = Source(spark, data_dir)
    return pred.predict_trend(_eval_dates(s), _model(s)[0])


def predict_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fitted seasonality on the grid and 30 future points."""
    s = Source(spark, data_dir)
    return pred.predict_seasonal(_eval_dates(s), _model(s)[0])


def predict_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend and seasonal parts of every fitted value and next forecast."""
    s = Source(spark, data_dir)
    frame = sp.future_frame(s.prepared(0), s.registry, s.t.covariates, n_historic="all")
    return pred.predict_components(frame.select("series_id", "ds"), _model(s)[0])


def trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and slope change of every trend changepoint."""
    return pred.trend_changes(_model(Source(spark, data_dir))[0])


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One period of every fitted seasonality."""
    return pred.seasonal_profile(_model(Source(spark, data_dir))[0])


def lag_importance(spark: SparkSession, data_dir: str, n_lags: int = 10, n_forecasts: int = 1) -> DataFrame:
    """Share of total absolute AR weight per lag."""
    return mdl.lag_importance(fit_autoregression(spark, data_dir, n_lags, n_forecasts))


def effect_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event and covariate weights, events also in target units."""
    s = Source(spark, data_dir)
    rg = _regressor_effects(s).withColumnRenamed("name", "feature")
    return mdl.effect_weights(_event_effects(s), rg, _y_params(s))


# -- streaming ------------------------------------------------------------------

def _has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings kept current by the ingestion stream.

    With a checkpoint folder configured, the readings are consumed by the
    streaming job into a fresh store below it and the merged table is read
    back; otherwise the identical batch rule is applied to the whole table.
    """
    s = Source(spark, data_dir)
    if not _has_checkpoint_dir(spark):
        return s.clean().select(*rd.CLEAN_COLUMNS)
    store = scratch_path(spark, "ingest-store")
    q = sing.start_ingest_stream(spark, data_dir, s.registry, store, store + "-checkpoint",
                                 file_glob=os.path.basename(table_path(data_dir, "readings")))
    q.awaitTermination()
    return sing.read_clean(spark, store).select(*rd.CLEAN_COLUMNS)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count, mean, min and max of on-time valid readings per series."""
    s = Source(spark, data_dir)
    if not _has_checkpoint_dir(spark):
        return hr.hourly_activity(s.t.readings, s.registry)
    store = scratch_path(spark, "hourly-store")
    q = hr.start_hourly_stream(spark, data_dir, s.registry, store, store + "-checkpoint",
                               file_glob=os.path.basename(table_path(data_dir, "readings")))
    q.awaitTermination()
    return hr.read_hourly(spark, store)


# -- evaluation and model selection -------------------------------------------------

def evaluate_holdout(spark: SparkSession, data_dir: str, valid_p: float = 0.2) -> DataFrame:
    """Training and holdout error of the default model per series."""
    return sel.evaluate_holdout(Source(spark, data_dir).prepared(0), valid_p)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation MAE per series and fold, with the average per series."""
    return sel.cross_validate(Source(spark, data_dir).prepared(0))


def refit_model(spark: SparkSession, data_dir: str, cut: str = "2023-01-01") -> DataFrame:
    """Models fitted on readings that arrived before ``cut``, refitted on all rows."""
    s = Source(spark, data_dir)
    early = rd.clean_readings(s.t.readings.where(F.col("ingested_at") < F.lit(cut).cast("timestamp_ntz")),
                              s.registry, by_period=True)
    prepared_early = stage(prep.prepare_series(early, s.registry, 0))
    params = stage(sc.scaling_params(prepared_early))
    model, _ = mdl.fit_decomposable(sc.normalize(prepared_early, params), feat.detect_seasonalities(prepared_early), params)
    return sel.refit(stage(model), s.prepared(0))


def search_hyperparameters(spark: SparkSession, data_dir: str, num_samples: int = 10) -> DataFrame:
    """Sampled settings of the decomposable model scored on a 20% holdout per series."""
    return sel.search_hyperparameters(Source(spark, data_dir).prepared(0), num_samples)


def select_trials(spark: SparkSession, data_dir: str, num_samples: int = 10) -> DataFrame:
    """Search trials ranked per series, the better half kept, the best named."""
    return sel.select_trials(search_hyperparameters(spark, data_dir, num_samples))


# -- benchmark ----------------------------------------------------------------------

#: Models of the published benchmark; the last four are neural networks, which this library doesn't train.
BENCHMARK_MODELS = ("NP", "LSTM", "NBeats", "DeepAR", "TFT")


def backtest_series(spark: SparkSession, data_dir: str, method: str = "onestep", only: DataFrame | None = None) -> DataFrame:
    """Holdout backtest of the decomposable model per series with the six benchmark metrics."""
    s = Source(spark, data_dir)
    settings = cat.series_settings(s.periods(), s.resampled(), method)
    settings = stage(settings if only is None else settings.join(only, "series_id", "left_semi"))
    return bt.backtest_series(s.prepared(1), settings, s.left_out(1), method)


def benchmark_models(spark: SparkSession, data_dir: str, usecase: str = "human", method: str = "onestep",
                     n_datasets: int | None = None) -> DataFrame:
    """Scores of the benchmark's models over the first series of a use case; those not built here say so."""
    first = cat.first_n_series(Source(spark, data_dir).registry, usecase, n_datasets if n_datasets else 1 << 30)
    scored = stage(backtest_series(spark, data_dir, method, first))
    models = F.explode(F.array(*map(F.lit, BENCHMARK_MODELS)))
    own = F.col("model") == "NP"
    return scored.withColumn("model", models).select(
        F.lit(usecase).alias("usecase"), "method", "series_id", "model", "metric", F.when(own, F.col("value")).alias("value"),
        F.when(own, F.col("status")).otherwise("model_not_built").alias("status"))


# -- simulated series -----------------------------------------------------------------

def weight_recovery_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far lag weights fitted to simulated series are from the weights that made them."""
    t = Source(spark, data_dir).t
    return rec.weight_recovery_error(t.ar_readings, t.series_true_ar_weights)


# -- holidays -------------------------------------------------------------------------

def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named public holidays per registered country for every year the readings touch."""
    return Source(spark, data_dir).holidays()


def attach_holidays(spark: SparkSession, data_dir: str, lower_window: int = 0, upper_window: int = 0) -> DataFrame:
    """Holiday flags of each prepared row of series with a country, per window offset."""
    s = Source(spark, data_dir)
    return hol.attach_holidays(s.prepared(0), s.registry, s.t.holiday_rules, lower_window, upper_window)


def holiday_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday names per series over the years of its training rows."""
    s = Source(spark, data_dir)
    return hol.holiday_vocabulary(s.prepared(0), s.registry, s.t.holiday_rules)


# -- penalised fits, histories and sequence windows --------------------------------------

def fit_history(spark: SparkSession, data_dir: str, valid_p: float = 0.2) -> DataFrame:
    """Training and holdout metrics for every iteration of the robust fit."""
    s = Source(spark, data_dir)
    prepared = s.prepared(0)
    rows = stage(sp.holdout_split(prepared, 0, 1, valid_p, values=("y",)))
    train = rows.where(F.col("role") == "train")
    norm = sc.normalize(rows, stage(sc.scaling_params(train))).withColumn("train", (F.col("role") == "train").cast("double"))
    return mdl.fit_history(mdl.decomposable_blocks(norm, feat.detect_seasonalities(train), others=("train",)))


def sequence_samples(spark: SparkSession, data_dir: str, n_lags: int = 60, n_forecasts: int = 20,
                     valid_p: float = 0.2) -> DataFrame:
    """Encoder and decoder windows per origin with the series' training-part target scaling.

    A window is for training only if its last target is.
    """
    s = Source(spark, data_dir)
    prepared = s.prepared(n_lags)
    split = sp.cutoff_split(prepared, valid_p)
    # Samples are many times as large as the rows, so only tables of a row per series are joined to them.
    cuts = stage(split.where(F.col("role") == "train").groupBy("series_id").agg(F.count("*").alias("n_train")))
    train = sp.with_index(prepared, ["series_id"]).join(cuts, "series_id").where(F.col("idx") < F.col("n_train"))
    params = stage(sc.scaling_params(stage(train.select("series_id", "ds", "y"))))
    samples = win.supervised_samples(sc.normalize(prepared, params), n_lags, n_forecasts)
    of_series = stage(sc.params_wide(params).join(cuts, "series_id").select("series_id", "n_train", "y_shift", "y_scale"))
    return (samples.join(of_series, "series_id")
            .select("series_id", "origin_ds", F.when(F.col("last") < F.col("n_train"), "train").otherwise("valid").alias("role"),
                    F.col("lags").alias("encoder"), F.col("targets").alias("decoder"), F.col("target_ds").alias("decoder_ds"),
                    (F.col("last") - n_lags - n_forecasts + 1).alias("time_idx"), "y_shift", "y_scale"))


# -- models of several components ------------------------------------------------------

def _joint_blocks(s: Source, n_lags: int, n_forecasts: int) -> tuple[DataFrame, DataFrame]:
    """Blocks with all features of the full model, and the names of its weights."""
    prepared = s.prepared(n_lags)
    rows = stage(jt.extended_rows(prepared, s.registry, n_forecasts))
    waves = stage(jt.season_waves(feat.detect_seasonalities(prepared)))
    holidays = jt.marks_of_holidays(rows, s.registry, stage(s.holidays()))
    marks = jt.marks_of_events(rows, s.registry, s.t.calendar_events).union(holidays)
    blocks = jt.model_blocks(rows, s.params(), F.array(*map(F.lit, feat.changepoints())), waves, marks, s.t.covariates,
                             n_lags, n_forecasts)
    return blocks, jt.weight_names(blocks, waves, n_lags, n_forecasts)


def joint_forecast(spark: SparkSession, data_dir: str, n_lags: int = 10, n_forecasts: int = 5,
                   out_dir: str | None = None) -> DataFrame:
    """Forecasts of the full model from every origin, with the parts of each.

    Trend, seasonality, events, holidays, covariates and lags are fitted together. Writes the tables
    ``weights``, ``forecasts`` and ``not_fitted`` (series and reason) to ``out_dir``, by default a new
    folder in the shared scratch space, and returns the forecasts.
    """
    s = Source(spark, data_dir)
    folder = out_dir or scratch_path(spark, "joint-model")
    blocks, names = _joint_blocks(s, n_lags, n_forecasts)
    fits = stage(jt.fit_jointly(blocks))
    _written(jt.weight_rows(fits, names), folder, "weights")
    too_short = fits.where("isnan(weights[0])").select("series_id", F.lit("no_complete_target").alias("reason"))
    _written(s.left_out(n_lags).union(too_short), folder, "not_fitted")
    return _written(jt.forecast_jointly(blocks, fits), folder, "forecasts")


def fit_sparse(spark: SparkSession, data_dir: str, n_lags: int = 10, n_forecasts: int = 1, out_dir: str | None = None,
               **penalties: float) -> DataFrame:
    """The weights of the full model that are left under penalties, written as table ``sparse_weights``.

    ``penalties`` are those of `tidecast.operators.joint.fit_sparsely`.
    """
    blocks, names = _joint_blocks(Source(spark, data_dir), n_lags, n_forecasts)
    left = jt.weight_rows(jt.fit_sparsely(blocks, **penalties), names).where("value <> 0")
    return _written(left, out_dir or scratch_path(spark, "sparse-model"), "sparse_weights")


def tune_series(spark: SparkSession, data_dir: str, valid_p: float = 0.2, out_dir: str | None = None) -> DataFrame:
    """Every trial of a search by halving for the settings that forecast each series best.

    Writes the settings that won as table ``best_settings``.
    """
    s = Source(spark, data_dir)
    rows = stage(jt.numbered_rows(s.prepared(100)))
    n_fit = F.col("n") - F.floor(F.lit(valid_p) * F.col("n"))
    cuts = rows.groupBy("series_id").agg(F.max("n").alias("n")).select(
        "series_id", n_fit.alias("n_fit"), F.lit(tune.LAGS[-1]).alias("n_lags"), F.lit(1).alias("n_forecasts"))
    blocks = jt.model_blocks(rows, s.params(), F.array(), jt.season_waves(_seasons(s)), settings=stage(cuts))
    trials = stage(tune.tune_series(blocks))
    best = F.max_by(F.struct(*tune.Trial._fields, "loss"), F.struct("round", -F.col("rank"))).alias("best")
    _written(trials.where("loss is not null").groupBy("series_id").agg(best).select("series_id", "best.*"),
             out_dir or scratch_path(spark, "tuning"), "best_settings")
    return trials


def fit_multiplicative_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """By what fraction of the trend each event and covariate raises or lowers every series.

    ``series_id, kind, name, weight``, with the trend's intercept and slope.
    """
    s = Source(spark, data_dir)
    rows = stage(jt.numbered_rows(s.prepared(0)))
    blocks = jt.model_blocks(rows, s.params(), F.array(), marks=jt.marks_of_events(rows, s.registry, s.t.calendar_events),
                             covariates=s.t.covariates)
    fits = stage(jt.fit_effects_on_trend(blocks))
    found = jt.weight_rows(fits, jt.weight_names(blocks)).select("series_id", F.col("component").alias("kind"), "name", F.col("value").alias("weight"))
    # Events that never fall on a row of a series have no effect there.
    windows = F.array(*(feat.offset_name(F.col("event"), k) for k in (-1, 0, 1)))
    events = s.t.calendar_events.select(F.explode(windows).alias("name")).distinct()
    silent = (fits.where("not isnan(weights[0])").select("series_id", F.lit("event").alias("kind")).crossJoin(F.broadcast(events))
              .join(found, ["series_id", "kind", "name"], "left_anti").withColumn("weight", F.lit(0.0)))
    return found.unionByName(silent)


def fit_custom_components(spark: SparkSession, data_dir: str, changepoints: tuple[str, ...] = (
        "2020-01-01", "2021-01-01", "2022-01-01", "2023-01-01", "2024-01-01"), largest_order: int = 5) -> DataFrame:
    """Fitted values of a trend that may bend at given dates and each series' own catalogued period."""
    s = Source(spark, data_dir)
    places = F.array(*((to_micros(F.lit(day).cast("timestamp_ntz")).cast("double") - F.col("t_shift")) / F.col("t_scale")
                       for day in changepoints))
    blocks = jt.model_blocks(jt.numbered_rows(s.prepared(0)), s.params(), places,
                             jt.custom_waves(s.periods(), s.registry, largest_order))
    fitted = jt.forecast_jointly(blocks, stage(jt.fit_jointly(blocks, SQUARED, tolerance=1e-9)))
    return fitted.select("series_id", "ds", "yhat", "trend", "seasonality")
