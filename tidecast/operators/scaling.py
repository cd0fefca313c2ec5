"""Per-series scaling parameters and their application.

Parameters are computed once from the training data and stored as a table
``(series_id, column, method, shift, scale)``; later data is scaled with the
stored values, so model time ``t`` runs from 0 to 1 over the training span and
beyond it afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.timecols import to_micros
from tidecast.plans.ordered import order_statistics

KEY = ["series_id"]


def _higher_position(q: float) -> F.Column:
    """0-based position ``ceil(q (n - 1))`` of the 'higher' quantile method."""
    return F.ceil(F.lit(q) * (F.col("_n") - 1).cast("double"))


def value_summary(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Per key: count, distinct count, min, max, mean, population deviation, q90, q95."""
    basic = df.where(F.col(value_col).isNotNull()).groupBy(*keys).agg(
        F.min(value_col).alias("vmin"), F.max(value_col).alias("vmax"),
        F.avg(value_col).alias("vmean"), F.stddev_pop(value_col).alias("vstd"))
    qs = order_statistics(df, keys, value_col,
                          {"q90": _higher_position(0.90), "q95": _higher_position(0.95)})
    return basic.join(qs.withColumnsRenamed({"_n": "n", "_distinct": "n_distinct"}), keys)


def soft_scale() -> F.Column:
    rng = F.col("q95") - F.col("vmin")
    return F.when(rng == 0, F.col("vmax") - F.col("vmin")).otherwise(rng)


def method_params(summary: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, method, shift, scale`` for minmax, standardize, soft and soft1."""
    w1 = F.col("q90") - F.col("vmin")
    w = F.when(w1 == 0, (F.col("vmax") - F.col("vmin")) / 1.25).otherwise(w1)
    rows = F.array(
        F.struct(F.lit("minmax").alias("method"), F.col("vmin").alias("shift"),
                 (F.col("vmax") - F.col("vmin")).alias("scale")),
        F.struct(F.lit("standardize").alias("method"), F.col("vmean").alias("shift"),
                 F.col("vstd").alias("scale")),
        F.struct(F.lit("soft").alias("method"), F.col("vmin").alias("shift"), soft_scale().alias("scale")),
        F.struct(F.lit("soft1").alias("method"), (F.col("vmin") - 0.125 * w).alias("shift"),
                 (1.25 * w).alias("scale")),
    )
    return summary.select(*keys, F.inline(rows))


def auto_params(summary: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, method, shift, scale`` under the automatic rule.

    Two distinct values scale min-max, more use 'soft'; fewer than two cannot
    be scaled and are marked 'invalid' with the identity (0, 1).
    """
    nd = F.col("n_distinct")
    method = F.when(nd == 2, "minmax").when(nd > 2, "soft").otherwise("invalid")
    shift = F.when(nd >= 2, F.col("vmin")).otherwise(F.lit(0.0))
    scale = (F.when(nd == 2, F.col("vmax") - F.col("vmin"))
             .when(nd > 2, soft_scale()).otherwise(F.lit(1.0)))
    return summary.select(*keys, method.alias("method"), shift.cast("double").alias("shift"),
                          scale.cast("double").alias("scale"))


def time_params(df: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """``keys, method='time', shift, scale``: first time and span in microseconds."""
    g = df.groupBy(*keys).agg(F.min("ds").alias("_a"), F.max("ds").alias("_b"))
    span = (to_micros("_b") - to_micros("_a")).cast("double")
    return g.select(*keys, F.lit("time").alias("method"), to_micros("_a").cast("double").alias("shift"),
                    F.when(span == 0, F.lit(1.0)).otherwise(span).alias("scale"))


def scaling_params(prepared: DataFrame) -> DataFrame:
    """``series_id, column, method, shift, scale`` for 'ds' and 'y' of each series."""
    ds = time_params(prepared).withColumn("column", F.lit("ds"))
    y = auto_params(value_summary(prepared, KEY, "y"), KEY).withColumn("column", F.lit("y"))
    cols = ["series_id", "column", "method", "shift", "scale"]
    return ds.select(*cols).unionByName(y.select(*cols))


def scaling_methods(prepared: DataFrame) -> DataFrame:
    """``series_id, method, shift, scale`` for the four named methods."""
    return method_params(value_summary(prepared, KEY, "y"), KEY)


def params_wide(params: DataFrame) -> DataFrame:
    """One row per series: ``t_shift, t_scale, y_shift, y_scale``."""
    g = params.groupBy("series_id").agg(
        F.max(F.when(F.col("column") == "ds", F.col("shift"))).alias("t_shift"),
        F.max(F.when(F.col("column") == "ds", F.col("scale"))).alias("t_scale"),
        F.max(F.when(F.col("column") == "y", F.col("shift"))).alias("y_shift"),
        F.max(F.when(F.col("column") == "y", F.col("scale"))).alias("y_scale"))
    return g


def normalize(df: DataFrame, params: DataFrame) -> DataFrame:
    """Add ``t`` and ``y_scaled`` using stored parameters (joined on the series key)."""
    w = params_wide(params)
    return (df.join(w, "series_id")
            .withColumn("t", (to_micros("ds").cast("double") - F.col("t_shift")) / F.col("t_scale"))
            .withColumn("y_scaled", (F.col("y") - F.col("y_shift")) / F.col("y_scale")))
