"""Model features per series row: seasonality, trend hinges, events and covariates.

Features are built as long tables (one row per series, time and feature) so
series may differ in which features they have without a schema per series.
Only bounded, per-row or halo-windowed work is done here.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.timecols import US_PER_DAY, days_since_epoch
from tidecast.plans.ordered import CORE, chunk_window, row_index, time_gaps, with_halo

KEY = ["series_id"]

# Automatic seasonalities of the decomposable model: (name, period in days,
# Fourier order, minimum span in days, spacing must be below this many days).
AUTO_SEASONALITIES = (
    ("yearly", 365.25, 6, 730.0, None),
    ("weekly", 7.0, 3, 14.0, 7.0),
    ("daily", 1.0, 6, 2.0, 1.0),
)


def detect_seasonalities(prepared: DataFrame) -> DataFrame:
    """``series_id, name, period_days, fourier_order`` of each enabled seasonality.

    Span is last minus first time; spacing is the smallest positive gap
    between consecutive times.
    """
    stats = time_gaps(prepared, KEY).select(
        "series_id", ((F.col("last") - F.col("first")) / US_PER_DAY).alias("_span"), (F.col("shortest") / US_PER_DAY).alias("_spacing"))
    entries = []
    for name, period, order, min_span, max_spacing in AUTO_SEASONALITIES:
        on = F.col("_span") >= min_span
        if max_spacing is not None:
            on = on & F.coalesce(F.col("_spacing") < max_spacing, F.lit(False))
        entries.append(F.when(on, F.struct(F.lit(name).alias("name"), F.lit(period).alias("period_days"),
                                           F.lit(order).alias("fourier_order"))))
    return (stats.select("series_id", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("s"))
            .select("series_id", "s.name", "s.period_days", "s.fourier_order"))


def fourier_features(rows: DataFrame, seasons: DataFrame) -> DataFrame:
    """``series_id, ds, name, k, sin_k, cos_k`` for every row and enabled term."""
    d = days_since_epoch("ds")
    joined = rows.select("series_id", "ds").join(seasons, "series_id")
    k = F.explode(F.sequence(F.lit(1), F.col("fourier_order"))).alias("k")
    x = joined.select("series_id", "ds", "name", "period_days", k)
    ang = F.lit(2 * math.pi) * F.col("k") * d / F.col("period_days")
    return x.select("series_id", "ds", "name", F.col("k").cast("int").alias("k"),
                    F.sin(ang).alias("sin_k"), F.cos(ang).alias("cos_k"))


def changepoints(n_changepoints: int = 10, changepoints_range: float = 0.9) -> list[float]:
    """Positions ``c_j = r j / (C + 1)`` of the trend changepoints in scaled time."""
    return [changepoints_range * j / (n_changepoints + 1) for j in range(1, n_changepoints + 1)]


def hinge_array(t: F.Column, cps: list[float]) -> F.Column:
    if not cps:
        return F.array().cast("array<double>")
    return F.array(*[F.greatest(t - F.lit(c), F.lit(0.0)) for c in cps])


def changepoint_features(normalized: DataFrame, n_changepoints: int = 10,
                         changepoints_range: float = 0.9) -> DataFrame:
    """``series_id, ds, t, segment, hinges`` from scaled time."""
    cps = changepoints(n_changepoints, changepoints_range)
    t = F.col("t")
    segment = sum((F.when(F.lit(c) <= t, 1).otherwise(0) for c in cps), F.lit(0))
    return normalized.select("series_id", "ds", "t", segment.cast("int").alias("segment"),
                             hinge_array(t, cps).alias("hinges"))


def event_vocabulary(events: DataFrame) -> list[str]:
    """Sorted distinct event names (a small, fixed configuration list)."""
    return sorted(r[0] for r in events.select("event").distinct().collect())


def event_flags(rows: DataFrame, registry: DataFrame, events: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``series_id, ds, flags``: every row with an array of ``event`` and ``flag`` of all registered events.

    An event row applies to a series when its scope is null or equals the
    series' use case. Repeated event rows neither add rows nor raise a flag above 1.
    """
    known = event_vocabulary(events)
    names = known if names is None else list(names)
    unknown = sorted(set(names) - set(known))
    if unknown:
        raise ValueError(f"unknown events: {unknown}")
    of_day = events.where(F.col("event").isin(names)).groupBy("ds").agg(F.collect_set(F.struct("event", "scope")).alias("_on"))

    def falls_here(name: str) -> F.Column:
        return F.exists("_on", lambda e: (e["event"] == name) & (e["scope"].isNull() | (e["scope"] == F.col("usecase"))))

    flags = F.array(*(F.struct(F.lit(n).alias("event"), F.when(falls_here(n), 1.0).otherwise(0.0).alias("flag")) for n in names))
    return (rows.select("series_id", "ds").join(registry.select("series_id", "usecase"), "series_id", "left").join(of_day, "ds", "left")
            .select("series_id", "ds", flags.cast("array<struct<event:string,flag:double>>").alias("flags")))


def attach_events(rows: DataFrame, registry: DataFrame, events: DataFrame,
                  names: list[str] | None = None) -> DataFrame:
    """``series_id, ds, event, flag`` for every row and registered event; see `event_flags`."""
    return event_flags(rows, registry, events, names).select("series_id", "ds", F.inline("flags"))


def offset_name(event: F.Column, k: int) -> F.Column:
    if k == 0:
        return event
    sign = "+" if k > 0 else "-"
    return F.concat(event, F.lit(f"_{sign}{abs(k)}"))


def event_window_lists(flagged: DataFrame, lower_window: int = -1, upper_window: int = 1) -> DataFrame:
    """``series_id, ds, features``: the rows of `event_windows` as an array per row of `event_flags`."""
    if lower_window > 0 or upper_window < 0:
        raise ValueError("lower_window must be <= 0 and upper_window >= 0")
    halo = with_halo(row_index(flagged, KEY), "idx", before=upper_window, after=-lower_window)
    offsets = range(lower_window, upper_window + 1)
    near = halo.select("series_id", "ds", "flags", CORE, *(F.lag("flags", k).over(chunk_window(KEY)).alias(f"_f{k - lower_window}") for k in offsets))

    def moved(k: int) -> F.Column:
        there = F.col(f"_f{k - lower_window}")
        return F.transform("flags", lambda e, i: F.struct(
            offset_name(e["event"], k).alias("feature"), F.lit(k).alias("offset"), F.coalesce(F.get(there, i)["flag"], F.lit(0.0)).alias("value")))

    return near.where(F.col(CORE)).select("series_id", "ds", F.concat(*map(moved, offsets)).alias("features"))


def event_windows(attached: DataFrame, lower_window: int = -1, upper_window: int = 1) -> DataFrame:
    """Spread each event flag over neighbouring rows: value at row i is the flag at i - k.

    ``attached`` is a result of `event_flags`, which is cheaper, or has a row per event, as of `attach_events`.
    """
    if "flags" in attached.columns:
        return event_window_lists(attached, lower_window, upper_window).select("series_id", "ds", F.inline("features"))
    if lower_window > 0 or upper_window < 0:
        raise ValueError("lower_window must be <= 0 and upper_window >= 0")
    times = row_index(attached.select("series_id", "ds").distinct(), KEY)
    idx = attached.join(times, ["series_id", "ds"])
    halo = with_halo(idx, "idx", before=upper_window, after=-lower_window)
    w = chunk_window(["series_id", "event"])
    offsets = []
    for k in range(lower_window, upper_window + 1):
        if k > 0:
            v = F.lag("flag", k, 0.0).over(w)
        elif k < 0:
            v = F.lead("flag", -k, 0.0).over(w)
        else:
            v = F.col("flag")
        halo = halo.withColumn(f"_v{k - lower_window}", v.cast("double"))
        offsets.append(F.struct(offset_name(F.col("event"), k).alias("feature"), F.lit(k).alias("offset"),
                                F.col(f"_v{k - lower_window}").alias("value")))
    return (halo.select("series_id", "ds", CORE, F.explode(F.array(*offsets)).alias("o"))
            .where(F.col(CORE)).select("series_id", "ds", "o.feature", "o.offset", "o.value"))


def latest_covariates(covariates: DataFrame) -> DataFrame:
    """Per ``(series_id, ds, name)`` the latest revision (ties by larger id), null values kept."""
    best = F.max_by(F.struct("value"), F.struct("recorded_at", "cov_id"))
    return (covariates.groupBy("series_id", "ds", "name").agg(best.alias("_b"))
            .select("series_id", "ds", "name", F.col("_b.value").alias("value")))


def attach_future_regressors(rows: DataFrame, covariates: DataFrame) -> DataFrame:
    """``series_id, ds, name, value``: each row with every covariate its series has."""
    kept = latest_covariates(covariates)
    names = covariates.select("series_id", "name").distinct()
    return (rows.select("series_id", "ds").join(names, "series_id")
            .join(kept, ["series_id", "ds", "name"], "left")
            .select("series_id", "ds", "name", "value"))


def rolling_mean_regressor(prepared: DataFrame, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Trailing and centred means of ``y`` over ``n`` rows, for each ``n``."""
    idx = row_index(prepared, KEY)
    before = max(n - 1 for n in windows)
    after = max((n - 1) // 2 for n in windows)
    halo = with_halo(idx, "idx", before=before, after=after)
    w = chunk_window(KEY)
    entries = []
    for n in windows:
        halo = (halo.withColumn(f"_t{n}", F.avg("y").over(w.rowsBetween(-(n - 1), 0)))
                .withColumn(f"_c{n}", F.avg("y").over(w.rowsBetween(-(n // 2), (n - 1) // 2))))
        entries.append(F.struct(F.lit(n).alias("n"), F.col(f"_t{n}").alias("trailing_mean"),
                                F.col(f"_c{n}").alias("centred_mean")))
    return (halo.select("series_id", "ds", CORE, F.explode(F.array(*entries)).alias("e"))
            .where(F.col(CORE)).select("series_id", "ds", "e.n", "e.trailing_mean", "e.centred_mean"))
