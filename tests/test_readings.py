from pyspark.sql import functions as F

from tests.oracle import duck, rows_equal
from tidecast import jobs
from tidecast.functions.timecols import parse_ds_text
from tidecast.operators import prepare_sql as psql
from tidecast.sources import readings_sql as rsql


def test_parse_forms(spark):
    texts = ["2021-02-28", " 20210228 ", "2021-02-28T10:11:12.5", "2021-02-28 10:11:12.123456",
             "2021-02-30", "2021-02-28 24:00:00", "2021-02-28 10:11:60", "2021-02-28T10:11:12Z",
             "2021-02-28T10:11:12+02:00", "1614470400", "", None, "31/12/2020", "2021-02-28 10:11:12.1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_ds_text("t")).collect()]
    assert [g is not None for g in got] == [True, True, True, True] + [False] * 10
    assert got[2].microsecond == 500000 and got[3].microsecond == 123456


def test_coerce_matches_sql(spark, sf_dir):
    rows_equal(jobs.coerce_readings(spark, sf_dir), duck(sf_dir), rsql.COERCED_READINGS)


def test_quarantine_matches_sql(spark, sf_dir):
    rows_equal(jobs.quarantine_readings(spark, sf_dir), duck(sf_dir), rsql.REJECTED_READINGS)


def test_clean_matches_sql(spark, sf_dir):
    rows_equal(jobs.clean_readings(spark, sf_dir), duck(sf_dir), rsql.LATEST_CLEAN_READINGS)


def test_resample_validate_prepare_match_sql(spark, sf_dir):
    con = duck(sf_dir)
    rows_equal(jobs.resample_series(spark, sf_dir), con, psql.with_clean(psql.RESAMPLED_SERIES))
    rows_equal(jobs.validate_series(spark, sf_dir), con, psql.with_clean(psql.SERIES_STATUS))
    rows_equal(jobs.prepare_series(spark, sf_dir), con, psql.with_clean(psql.PREPARED_WITHOUT_LAGS))
    rows_equal(jobs.index_series(spark, sf_dir), con, psql.with_clean(psql.INDEXED_SERIES))
    rows_equal(jobs.naive_forecast(spark, sf_dir), con, psql.with_clean(psql.NAIVE_FORECAST))


def test_scaling_and_splits_match_sql(spark, sf_dir):
    con = duck(sf_dir)
    rows_equal(jobs.scaling_params(spark, sf_dir), con, psql.with_clean(psql.SERIES_SCALING))
    rows_equal(jobs.scaling_methods(spark, sf_dir), con, psql.with_clean(psql.SCALING_BY_METHOD))
    rows_equal(jobs.cutoff_split(spark, sf_dir), con, psql.with_clean(psql.CUT_ROLES))
    rows_equal(jobs.holdout_split(spark, sf_dir), con, psql.with_clean(psql.HOLDOUT_ROLES))


def test_normalized_and_linear_trend_match_sql(spark, sf_dir):
    from tidecast.operators import models_sql as msql
    con = duck(sf_dir)
    rows_equal(jobs.normalize_series(spark, sf_dir), con, psql.with_clean(psql.NORMALIZED_SERIES))
    rows_equal(jobs.fit_linear_trend(spark, sf_dir), con, psql.with_clean(msql.LEVEL_AND_SLOPE), rel=1e-7, abs_tol=1e-7)


def test_folds_and_seasonalities_match_sql(spark, sf_dir):
    con = duck(sf_dir)
    rows_equal(jobs.cv_folds(spark, sf_dir), con, psql.with_clean(psql.FOLD_ROLES))
    rows_equal(jobs.detect_seasonalities(spark, sf_dir), con, psql.with_clean(psql.ENABLED_SEASONALITIES))
