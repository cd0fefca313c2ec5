"""Series collections, the period catalogue, benchmark settings and published scores."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns of the wide period catalogue, in the order they are searched for a
# use case name.
PERIOD_COLUMNS = ("economics", "finance", "human_access", "nature_and_demographic")


def read_scores(scores: DataFrame) -> DataFrame:
    """Split score labels ``<metric>_<model>_<method>`` and name the series of each score."""
    parts = F.split(F.col("label"), "_", 3)
    return scores.select(
        "score_id",
        F.try_element_at(parts, F.lit(1)).alias("metric"),
        F.try_element_at(parts, F.lit(2)).alias("model"),
        F.try_element_at(parts, F.lit(3)).alias("method"),
        F.regexp_replace("series_file", r"\.csv$", "").alias("series_id"),
        "value")


def leaderboard(read: DataFrame) -> DataFrame:
    """Mean score per metric, method, use case and model; NaN left out, +inf kept."""
    v = F.col("value")
    is_nan = F.coalesce(F.isnan(v), F.lit(False))
    counted = v.isNotNull() & ~is_nan
    return (read.withColumn("usecase", F.regexp_extract("series_id", r"^(.*)_", 1))
            .groupBy("metric", "method", "usecase", "model")
            .agg(F.when(F.count_if(v == float("inf")) > 0, F.lit(float("inf")))
                 .otherwise(F.avg(F.when(counted, v))).alias("mean_value"),
                 F.count_if(counted).alias("n_values"),
                 F.count_if(is_nan).alias("n_nan")))


def series_collection(registry: DataFrame, usecase: str = "human") -> DataFrame:
    """Series named exactly ``<usecase>_<digits>``, with the number read from the name (null beyond 64 bits)."""
    pattern = "^" + re.escape(usecase) + "_([0-9]+)\\z"
    return (registry.where(F.col("series_id").rlike(pattern))
            .select("series_id",
                    F.regexp_extract("series_id", pattern, 1).try_cast("long").alias("series_no"),
                    "freq"))


def first_n_series(registry: DataFrame, usecase: str = "human", n: int = 10) -> DataFrame:
    """The ``n`` series of a use case with the smallest numbers, ranked 1..n.

    A distributed top-k (sort with limit) keeps at most ``n`` rows; the rank is
    then numbered over those few rows only.
    """
    top = series_collection(registry, usecase).orderBy("series_no", "series_id").limit(n)
    return top.select("series_id", "series_no",
                      F.row_number().over(Window.orderBy("series_no", "series_id")).alias("rank"))


def period_catalog_long(registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each registered series' seasonal period from the wide catalogue."""
    uc = F.col("usecase")
    period = F.lit(None).cast("int")
    for c in reversed(PERIOD_COLUMNS):
        period = F.when(F.instr(F.lit(c), uc) > 0, F.col(c)).otherwise(period)
    return (registry.select("series_id", "usecase", "series_no")
            .join(catalog, "series_no", "left")
            .select("series_id", "usecase", "series_no", period.cast("int").alias("period")))


def freq_code(period: F.Column) -> F.Column:
    """Frequency implied by a seasonal period, as the benchmark assigns it."""
    return (F.when(period == 4, "Q").when(period == 12, "M").when(period.isin(7, 52), "W")
            .when(period.isin(24, 96), "H").otherwise("D"))


def series_settings(periods: DataFrame, resampled: DataFrame, method: str = "onestep") -> DataFrame:
    """Lag count, horizon and frequency per series from its catalogued period."""
    if method not in ("onestep", "multistep"):
        raise ValueError(f"unknown method {method!r}")
    n = resampled.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows"))
    p = F.col("period")
    h = F.lit(1) if method == "onestep" else F.least(F.floor(F.col("n_rows") * 0.2).cast("int"), p)
    return (periods.where(p.isNotNull()).join(n, "series_id")
            .where(F.col("n_rows") >= 1)
            .select("series_id", "period", p.alias("n_lags"), freq_code(p).alias("freq_code"),
                    h.cast("int").alias("n_forecasts"), "n_rows"))
