"""From clean readings to gap-free model input per series.

The steps mirror a forecaster's missing-data policy for many series at once:
resample onto each series' declared grid, complete the grid, impute short gaps
(linear first, then a centred rolling mean), and keep only series that can be
modelled. All per-series ordered work goes through :mod:`tidecast.plans.ordered`,
so no step needs a whole series in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.grid import floor_to_grid, grid_point, is_on_grid, step_micros, steps_between
from tidecast.plans.ordered import CORE, DEFAULT_CHUNK, chunk_window, nearest_observed, row_index, with_halo
from tidecast.session import stage

KEY = ["series_id"]

# Gap policy of the decomposable forecaster: linear fill reaches at most five
# rows in from either end of a gap; what is left takes the mean of a centred
# window of 30 rows (15 before, 14 after) when at least 10 of them hold values.
LINEAR_LIMIT = 5
ROLLING_BEFORE = 15
ROLLING_AFTER = 14
ROLLING_MIN_VALUES = 10


def series_freqs(registry: DataFrame) -> DataFrame:
    """``series_id, freq, step`` (see `step_micros`) of registered series that declare a frequency."""
    return registry.where(F.col("freq").isNotNull()).select("series_id", "freq", step_micros("freq").alias("step"))


def resample_series(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Average clean readings into the grid period each falls in.

    Returns ``series_id, ds, y, n_readings``: ``y`` is the mean of non-null
    values (null if all are null) and ``n_readings`` counts every mapped row.
    The aggregate is keyed by ``(series_id, grid point)`` and partially
    aggregated before the shuffle.
    """
    mapped = (clean.join(series_freqs(registry), "series_id")
              .select("series_id", floor_to_grid("ds", "freq", F.col("step")).alias("period"), F.lit(True).alias("on_grid"), "y")
              .where(F.col("period").isNotNull()))
    return on_grid(period_values(mapped))


def period_values(clean: DataFrame) -> DataFrame:
    """The mean, least and largest value of every ``period``, and its number of readings.

    ``clean`` is a result of `clean_readings` by period. Periods of series whose frequency has no grid are there too.
    """
    return clean.groupBy("series_id", "period", "on_grid").agg(
        F.avg("y").alias("y"), F.count(F.lit(1)).alias("n_readings"), F.min("y").alias("low"), F.max("y").alias("high"))


def on_grid(periods: DataFrame) -> DataFrame:
    """The columns and rows of `resample_series` from a result of `period_values`."""
    return periods.where("on_grid").select("series_id", F.col("period").alias("ds"), "y", "n_readings")


def grid_places(resampled: DataFrame, registry: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Resampled rows with their grid position ``idx`` and those of the row and of the value before them.

    Returns ``series_id, freq, step, first, idx, y, before, seen``; ``first`` is the time of position 0, and
    ``before`` and ``seen`` are null where nothing precedes.
    """
    bounds = resampled.groupBy("series_id").agg(F.min("ds").alias("first"), F.max("ds").alias("_last")).join(series_freqs(registry), "series_id")
    length = steps_between("first", "_last", "freq", F.col("step"))
    bounds = stage(bounds.select("series_id", "freq", "step", "first", (length >= chunk).alias("_long")))
    idx = steps_between("first", F.col("ds"), "freq", F.col("step"))
    placed = resampled.join(bounds, "series_id").select("series_id", "freq", "step", "first", "_long", idx.alias("idx"), "y")
    placed = placed.withColumn("_chunk", F.floor(F.col("idx") / chunk))
    value = F.when(F.col("y").isNotNull(), F.col("idx"))
    inside = Window.partitionBy("series_id", "_chunk").orderBy("idx")
    near = placed.withColumns({"before": F.lag("idx").over(inside), "seen": F.max(value).over(inside.rowsBetween(Window.unboundedPreceding, -1))})
    # What precedes the first rows of a chunk lies in an earlier one; only long series have any.
    earlier = Window.partitionBy("series_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = placed.where("_long").groupBy("series_id", "_chunk").agg(F.max("idx").alias("_end"), F.max(value).alias("_value")).select(
        "series_id", "_chunk", F.max("_end").over(earlier).alias("_end"), F.max("_value").over(earlier).alias("_value")).where("_end is not null")
    return near.join(F.broadcast(ends), ["series_id", "_chunk"], "left").select(
        "series_id", "freq", "step", "first", "idx", "y", F.coalesce("before", "_end").alias("before"), F.coalesce("seen", "_value").alias("seen"))


def fill_grid(places: DataFrame) -> DataFrame:
    """The rows of `grid_places` and before each of them the grid points that lack a row; see `grid_frame`."""
    here = F.col("place") == F.col("idx")
    rows = places.withColumn("place", F.explode(F.sequence(F.coalesce(F.col("before") + 1, "idx"), "idx")))
    return rows.select("series_id", grid_point("first", F.col("place"), "freq", F.col("step")).alias("ds"),
                       F.col("place").alias("idx"), F.when(here, F.col("y")).alias("y"), (~here).alias("is_added"))


def grid_frame(resampled: DataFrame, registry: DataFrame) -> DataFrame:
    """Every grid point between each series' first and last resampled time.

    Returns ``series_id, ds, idx, y, is_added``; ``idx`` is the grid position
    from 0, computed by calendar arithmetic rather than by numbering rows.
    """
    return fill_grid(grid_places(resampled, registry))


def complete_grid(resampled: DataFrame, registry: DataFrame) -> DataFrame:
    """``series_id, ds, y, is_added`` for every grid point of every series."""
    return grid_frame(resampled, registry).select("series_id", "ds", "y", "is_added")


def impute_frame(grid: DataFrame) -> DataFrame:
    """Fill gaps of an indexed grid (``series_id, ds, idx, y``).

    Adds ``y_filled``, ``imputed`` and the nearest observed positions
    ``prev_idx`` / ``next_idx`` of the original values.
    """
    near = nearest_observed(grid, KEY, "y")
    i, p, n = F.col("idx"), F.col("prev_idx"), F.col("next_idx")
    yp, yn = F.col("prev_val"), F.col("next_val")
    close_p, close_n = (i - p) <= LINEAR_LIMIT, (n - i) <= LINEAR_LIMIT
    linear = (F.when(F.col("y").isNotNull(), F.col("y"))
              .when(p.isNotNull() & n.isNotNull() & (close_p | close_n),
                    yp + (yn - yp) * (i - p).cast("double") / (n - p).cast("double"))
              .when(p.isNull() & n.isNotNull() & close_n, yn)
              .when(n.isNull() & p.isNotNull() & close_p, yp))
    step1 = near.withColumn("_lin", linear)
    halo = with_halo(step1, "idx", before=ROLLING_BEFORE, after=ROLLING_AFTER)
    frame = chunk_window(KEY).rowsBetween(-ROLLING_BEFORE, ROLLING_AFTER)
    rolled = (halo.withColumn("_avg", F.avg("_lin").over(frame))
              .withColumn("_cnt", F.count("_lin").over(frame))
              .where(F.col(CORE)))
    filled = F.coalesce(F.col("_lin"), F.when(F.col("_cnt") >= ROLLING_MIN_VALUES, F.col("_avg")))
    return (rolled.withColumn("y_filled", filled)
            .withColumn("imputed", F.col("y").isNull() & filled.isNotNull())
            .drop("_lin", "_avg", "_cnt", "_chunk", CORE))


def impute_missing(grid: DataFrame) -> DataFrame:
    """``series_id, ds, y, imputed`` after the two-step gap fill."""
    return impute_frame(grid).select("series_id", "ds", F.col("y_filled").alias("y"), "imputed")


def drop_missing_target(resampled: DataFrame) -> DataFrame:
    """Rows with a target value only; the policy for models without lags."""
    return resampled.where(F.col("y").isNotNull()).select("series_id", "ds", "y")


def validate_series(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Status and counts of every registered series.

    ``status`` is the first of ``no_freq``, ``no_rows``, ``all_missing``,
    ``constant`` that applies, else ``ok``.
    """
    reg = registry.select("series_id", "freq", step_micros("freq").alias("step"))
    stats = (clean.join(reg, "series_id")
             .groupBy("series_id")
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_if(F.col("y").isNull()).alias("n_null_y"),
                  F.count_distinct("y").alias("n_distinct_y"),
                  F.count_if(F.col("ds") != floor_to_grid("ds", "freq", F.col("step"))).alias("n_off_grid")))
    out = reg.join(stats, "series_id", "left").select(
        "series_id", "freq",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_rows", "n_null_y", "n_distinct_y", "n_off_grid")])
    status = _status(F.col("n_rows") == 0, F.col("n_null_y") == F.col("n_rows"), F.col("n_distinct_y") == 1)
    return out.select("series_id", "n_rows", "n_null_y", "n_distinct_y", "n_off_grid",
                      status.alias("status"))


def _status(no_rows: Column, all_missing: Column, constant: Column) -> Column:
    return (F.when(F.col("freq").isNull(), "no_freq").when(no_rows, "no_rows").when(all_missing, "all_missing")
            .when(constant, "constant").otherwise("ok"))


def series_status(periods: DataFrame, registry: DataFrame) -> DataFrame:
    """``series_id, status`` as in `validate_series`, from a result of `period_values`."""
    stats = periods.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    status = _status(F.col("n").isNull(), F.col("high").isNull(), F.col("low") == F.col("high"))
    return registry.select("series_id", "freq").join(stats, "series_id", "left").select("series_id", status.alias("status"))


def closable_series(places: DataFrame) -> DataFrame:
    """Series whose inner gaps between observed values are all short enough to close.

    A run of more than 30 missing grid points between two observed values
    always leaves a null after imputation, so such series can be dropped before
    their (possibly huge, mostly empty) grid is ever built.
    """
    max_inner = ROLLING_BEFORE + ROLLING_AFTER + 1
    gaps = places.where(F.col("y").isNotNull()).groupBy("series_id").agg(F.max(F.col("idx") - F.col("seen") - 1).alias("_g"))
    return gaps.where(F.coalesce(F.col("_g"), F.lit(0)) <= max_inner).select("series_id")


def prepare_frame(periods: DataFrame, registry: DataFrame, n_lags: int = 0) -> tuple[DataFrame, DataFrame]:
    """Model input and the report of left-out series.

    With ``n_lags = 0`` rows without a target are dropped; otherwise the grid
    is completed and imputed. A series whose status is not ``ok``, or that
    still holds a null, is left out whole. Returns ``(prepared, left_out)``:
    ``prepared`` has ``series_id, ds, y, imputed``, with lags also the row
    number ``idx``; ``left_out`` has ``series_id, reason``. ``periods`` is a
    result of `period_values`, best staged.
    """
    # Tables of one row per series are staged, so that Spark knows how small they are when it joins them.
    status, resampled = stage(series_status(periods, registry)), on_grid(periods)
    ok = status.where(F.col("status") == "ok").select("series_id")
    if n_lags == 0:
        rows = drop_missing_target(resampled).withColumn("imputed", F.lit(False))
        holes = rows.where(F.lit(False)).select("series_id")
    else:
        places = stage(grid_places(resampled, registry))
        closable = stage(closable_series(places))
        ok = stage(ok.join(closable, "series_id", "left_semi"))
        filled = stage(impute_frame(stage(fill_grid(places.join(ok, "series_id", "left_semi")))))
        rows = filled.select("series_id", "ds", F.col("y_filled").alias("y"), "imputed", "idx")
        holes = stage(filled.where(F.col("y_filled").isNull()).select("series_id")
                      .unionByName(places.select("series_id").join(closable, "series_id", "left_anti"))
                      .distinct())
        ok = stage(ok.join(holes, "series_id", "left_anti"))
    prepared = rows.join(ok, "series_id", "left_semi")
    left_out = (status.join(holes.withColumn("_hole", F.lit(True)), "series_id", "left")
                .select("series_id",
                        F.when(F.col("status") != "ok", F.col("status"))
                        .when(F.col("_hole"), F.lit("unfilled_gap")).alias("reason"))
                .where(F.col("reason").isNotNull()))
    return prepared, left_out


def prepare_series(clean: DataFrame, registry: DataFrame, n_lags: int = 0) -> DataFrame:
    """``series_id, ds, y, imputed``: gap-free model input per series, from clean readings by period."""
    return prepare_frame(stage(period_values(clean)), registry, n_lags)[0].select("series_id", "ds", "y", "imputed")


def gap_report(grid_indexed: DataFrame) -> DataFrame:
    """Per series: grid size, added points, nulls before and after filling, longest gap."""
    f = impute_frame(grid_indexed)
    n_grid = F.count(F.lit(1))
    run = (F.coalesce(F.col("next_idx"), F.col("_n")) - F.coalesce(F.col("prev_idx"), F.lit(-1)) - 1)
    with_n = f.join(f.groupBy("series_id").agg(n_grid.alias("_n")), "series_id")
    return with_n.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_grid"),
        F.count_if(F.col("is_added")).alias("n_added"),
        F.count_if(F.col("y").isNull()).alias("n_null_before"),
        F.count_if(F.col("imputed")).alias("n_imputed"),
        F.count_if(F.col("y_filled").isNull()).alias("n_still_missing"),
        F.coalesce(F.max(F.when(F.col("y").isNull(), run)), F.lit(0)).cast("long").alias("longest_gap"),
    )


def index_series(prepared: DataFrame) -> DataFrame:
    """``series_id, ds, idx``: 0-based position of each row by time."""
    return row_index(prepared, KEY).select("series_id", "ds", "idx")


def naive_forecast(prepared: DataFrame) -> DataFrame:
    """Previous actual as the forecast of every row, whatever the time distance."""
    idx = row_index(prepared, KEY)
    halo = with_halo(idx, "idx", before=1)
    return (halo.withColumn("yhat_naive", F.lag("y", 1).over(chunk_window(KEY)))
            .where(F.col(CORE)).select("series_id", "ds", "y", "yhat_naive"))


def off_grid(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Clean readings that are not points of their series' declared grid."""
    return (clean.join(series_freqs(registry), "series_id")
            .where(~is_on_grid("ds", "freq")).select("series_id", "ds", "y"))
