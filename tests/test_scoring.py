import pytest

from tests.oracle import duck, rows_equal
from tidecast import jobs
from tidecast.operators import scoring_sql as q

CASES = [
    ("forecast_by_origin", q.FORECASTS_WITH_ACTUALS),
    ("error_metrics", q.RUN_ERRORS),
    ("smape_scores", q.RUN_SMAPE),
    ("mase_scores", q.RUN_MASE),
    ("estimation_shares", q.RUN_ESTIMATION_SHARES),
    ("accuracy_shares", q.RUN_ACCURACY_SHARES),
    ("metrics_by_step", q.RUN_STEP_ERRORS),
    ("read_scores", q.SPLIT_SCORES),
    ("leaderboard", q.SCORE_MEANS),
    ("series_collection", q.HUMAN_SERIES),
    ("first_n_series", q.FIRST_TEN_HUMAN_SERIES),
    ("period_catalog_long", q.SERIES_PERIODS),
    ("series_settings", q.ONESTEP_SETTINGS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, sql):
    rows_equal(getattr(jobs, name)(spark, sf_dir), duck(sf_dir), q.with_resampled(sql))


@pytest.mark.parametrize("name,sql", CASES[:7], ids=[c[0] for c in CASES[:7]])
def test_matches_sql_on_odd_rows(spark, data_root, name, sql):
    odd = data_root.rstrip("/") + "/odd"
    rows_equal(getattr(jobs, name)(spark, odd), duck(odd), q.with_resampled(sql))
