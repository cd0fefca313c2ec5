"""Typing, validation and deduplication of raw readings.

Raw readings arrive dirty: text times in several forms (and some zoned, blank or
impossible), non-finite values, unknown series, re-sent copies and corrections.
Three views are derived declaratively from them:

* :func:`coerce_readings` types every row and drops nothing;
* :func:`quarantine_readings` lists the rejected rows with the first reason;
* :func:`clean_readings` keeps, per ``(series_id, ds)``, the latest arrival.

The deduplication is a ``max_by`` aggregate keyed by ``(series_id, ds)``: a
partial aggregate runs before the shuffle, and because the time is part of the
key a series that holds a third of all rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.grid import floor_to_grid, step_micros
from tidecast.functions.timecols import finite_or_null, is_zoned_text, parse_ds_text, trimmed

CLEAN_COLUMNS = ["series_id", "ds", "y", "reading_id", "ingested_at"]
QUARANTINE_COLUMNS = ["reading_id", "series_id", "ds_text", "reason"]


def coerce_readings(readings: DataFrame) -> DataFrame:
    """Every reading typed: ``ds`` parsed from its text, non-finite ``y`` as null."""
    return readings.select(
        "reading_id", "series_id",
        parse_ds_text("ds_text").alias("ds"),
        finite_or_null("y").alias("y"),
    )


def _known_series(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings with a ``_known`` flag for an exact registry match.

    The registry has one row per series and is joined on the key; Catalyst
    chooses a broadcast only when its measured size allows it.
    """
    ids = registry.select(F.col("series_id").alias("_rid")).distinct()
    return (readings.join(ids, readings["series_id"] == ids["_rid"], "left")
            .withColumn("_known", F.col("_rid").isNotNull()).drop("_rid"))


def _reason(ds: F.Column) -> F.Column:
    t = trimmed("ds_text")
    return (F.when(F.col("series_id").isNull(), F.lit("null_series"))
            .when(~F.col("_known"), F.lit("unknown_series"))
            .when(F.col("ds_text").isNull() | (t == ""), F.lit("null_ds"))
            .when(is_zoned_text("ds_text"), F.lit("zoned_ds"))
            .when(ds.isNull(), F.lit("bad_ds")))


def validated_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Every reading with its parsed ``ds``, cleaned ``y`` and rejection ``reason``."""
    ds = parse_ds_text("ds_text")
    return (_known_series(readings, registry)
            .withColumn("ds", ds)
            .withColumn("reason", _reason(F.col("ds")))
            .withColumn("y", finite_or_null("y"))
            .drop("_known"))


def quarantine_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Rejected readings: ``reading_id, series_id, ds_text, reason``."""
    return (validated_readings(readings, registry)
            .where(F.col("reason").isNotNull())
            .select(*QUARANTINE_COLUMNS))


def latest_per_key(valid: DataFrame, *periods: str) -> DataFrame:
    """Keep, per ``(series_id, ds)``, the latest ``ingested_at``, ties by larger id.

    A null ``y`` can win: a later arrival always replaces an earlier one.
    ``periods`` are columns that follow from series and time; they are kept.
    """
    best = F.max_by(F.struct("y", "reading_id", "ingested_at"),
                    F.struct("ingested_at", "reading_id"))
    # Rows are sorted by these columns, in this order: times compare faster than names.
    return (valid.groupBy("ds", *periods, "series_id").agg(best.alias("_w"))
            .select("series_id", "ds", "_w.y", "_w.reading_id", "_w.ingested_at", *periods))


def clean_readings(readings: DataFrame, registry: DataFrame, by_period: bool = False) -> DataFrame:
    """One row per ``(series_id, ds)`` of valid readings, the latest arrival kept.

    With ``by_period`` only series that declare a frequency are there. Their rows also have the
    grid ``period`` that they fall in, or their own time and ``on_grid`` false if the frequency has
    no grid. The rows of a period lie together, so summing them up moves no data again.
    """
    # Exactly the rows without a reason to reject them: of a known series, with a time.
    known = readings.join(registry.select("series_id"), "series_id", "left_semi")
    valid = known.select("series_id", parse_ds_text("ds_text").alias("ds"), finite_or_null("y").alias("y"), "reading_id", "ingested_at")
    valid = valid.where(F.col("ds").isNotNull())
    if not by_period:
        return latest_per_key(valid)
    freqs = registry.where("freq is not null").select("series_id", "freq", step_micros("freq").alias("step"))
    placed = (valid.join(freqs, "series_id").withColumn("period", floor_to_grid("ds", "freq", F.col("step"))).drop("freq", "step")
              .withColumns({"on_grid": F.col("period").isNotNull(), "period": F.coalesce("period", "ds")}))
    return latest_per_key(placed.repartition("series_id", "period"), "period", "on_grid")
