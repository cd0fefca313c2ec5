"""Values at the edges of what scoring, parsing and cataloguing accept, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tidecast.functions.timecols import parse_ds_text
from tidecast.operators import catalog, scoring

T0 = dt.datetime(2024, 1, 1)


def forecast_rows(spark, rows):
    schema = "run_id string, model string, series_id string, origin_ds timestamp_ntz, step int, ds timestamp_ntz, fc_id long, y double, yhat double"
    return spark.createDataFrame([(r, "m", "human_1", T0 + dt.timedelta(o), s, T0 + dt.timedelta(o + s), i, y, f)
                                  for i, (r, o, s, y, f) in enumerate(rows)], schema)


def test_smape_is_undefined_where_value_and_forecast_cancel(spark):
    got = scoring.smape_scores(forecast_rows(spark, [("a", 0, 1, 1.0, -1.0), ("a", 1, 1, 1.0, 3.0)])).first()
    assert (got.smape, got.n_origins, got.n_undefined) == (100.0, 2, 1)


def test_white_space_around_times_is_ignored(spark):
    rows = spark.createDataFrame([("\t2024-01-01\n",), (" 20240101 ",), ("2024-01-01 x",)], "t string")
    assert [r[0] for r in rows.select(parse_ds_text("t")).collect()] == [T0, T0, None]


def test_series_names_match_to_the_end(spark):
    names = ["human_1", "human_1\n", "human_99999999999999999999", "xhuman_2"]
    rows = spark.createDataFrame([(n, "D") for n in names], "series_id string, freq string")
    got = catalog.series_collection(rows).collect()
    assert {(r.series_id, r.series_no) for r in got} == {("human_1", 1), ("human_99999999999999999999", None)}


def test_new_scores_replace_published_ones(spark):
    card = spark.createDataFrame([("r1", "m", "human_1", "human", "smape", 1.0), ("r2", "m", "human_1", "human", "smape", 2.0),
                                  ("r2", "m", "human_1", "human", "mase", None)],
                                 "run_id string, model string, series_id string, usecase string, metric string, value double")
    runs = spark.createDataFrame([("r1", T0, 1), ("r2", T0, 1)], "run_id string, created_at timestamp, step int")
    old = spark.createDataFrame([(1, "smape_m_1step", "human_1.csv", 9.0), (2, "mase_m_1step", "human_1.csv", 7.0),
                                 (3, "mase_m_1step", "human_1.csv", None)], "score_id long, label string, series_file string, value double")
    got = {(r.label, r.value, r.origin) for r in scoring.merged_scores(card, runs, old).collect()}
    assert got == {("smape_m_1step", 2.0, "new"), ("mase_m_1step", None, "published")}


def test_best_run_is_chosen_on_common_targets(spark):
    rows = [("a", 0, 1, 10.0, 11.0), ("b", 0, 1, 10.0, 12.0), ("b", 1, 1, 10.0, 10.0), ("a", 3, 1, None, 5.0), ("a", 2, 2, None, 6.0), ("b", 3, 1, None, 8.0)]
    fbo = forecast_rows(spark, rows)
    actual = fbo.where(F.col("y").isNotNull()).select("series_id", "ds", "y").distinct()
    got = scoring.best_forecasts(fbo, actual).collect()
    assert [(r.run_id, r.yhat, r.mae, r.n_common, r.ds) for r in got] == [("a", 5.0, 1.0, 1, T0 + dt.timedelta(4))]
