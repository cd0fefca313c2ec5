"""Declared schemas of the service's raw tables and their readers.

Reading with a declared schema keeps a malformed file from silently changing
column types, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

READINGS = ("reading_id bigint, series_id string, ds_text string, y double, "
            "ingested_at timestamp_ntz, source string")
SERIES_REGISTRY = ("series_id string, usecase string, series_no bigint, freq string, "
                   "country string, unit string, description string, registered_at timestamp_ntz")
PERIOD_CATALOG = ("series_no bigint, economics int, finance int, human_access int, "
                  "nature_and_demographic int")
CALENDAR_EVENTS = "event string, ds timestamp_ntz, scope string"
COVARIATES = ("cov_id bigint, series_id string, ds timestamp_ntz, name string, value double, "
              "recorded_at timestamp_ntz")
EXTERNAL_FORECASTS = ("fc_id bigint, run_id string, model string, series_id string, "
                      "origin_ds timestamp_ntz, step int, ds timestamp_ntz, yhat double, "
                      "created_at timestamp_ntz")
PUBLISHED_SCORES = "score_id bigint, label string, series_file string, value double"
HOLIDAY_RULES = ("rule_id bigint, country string, holiday string, kind string, month int, day int, weekday int, "
                 "nth int, shift int, on_date date, first_year int, last_year int")
AR_READINGS = "ar_id bigint, series_id string, pos bigint, y double"
SERIES_TRUE_AR_WEIGHTS = "weight_id bigint, series_id string, lag int, weight double"

SCHEMAS = {
    "readings": READINGS,
    "series_registry": SERIES_REGISTRY,
    "period_catalog": PERIOD_CATALOG,
    "calendar_events": CALENDAR_EVENTS,
    "covariates": COVARIATES,
    "external_forecasts": EXTERNAL_FORECASTS,
    "published_scores": PUBLISHED_SCORES,
    "holiday_rules": HOLIDAY_RULES,
    "ar_readings": AR_READINGS,
    "series_true_ar_weights": SERIES_TRUE_AR_WEIGHTS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
