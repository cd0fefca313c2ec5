"""Plain-SQL statements (DuckDB dialect) of the forecast scores.

They expect the resampled series as a view ``resampled`` (see
:func:`with_resampled`) and the raw tables under their own names.
"""

from tidecast.operators.prepare_sql import RESAMPLED_SERIES, with_clean

FORECASTS_WITH_ACTUALS = """
SELECT f.fc_id, f.run_id, f.model, f.series_id, f.origin_ds, f.step, f.ds,
       CASE WHEN isnan(f.yhat) THEN NULL ELSE f.yhat END AS yhat, r.y,
       CASE WHEN isnan(f.yhat) THEN NULL ELSE f.yhat END - r.y AS residual
FROM external_forecasts f LEFT JOIN resampled r USING (series_id, ds)
"""

RUN_ERRORS = f"""
WITH b AS ({FORECASTS_WITH_ACTUALS}),
s AS (SELECT *, (y IS NOT NULL AND yhat IS NOT NULL AND isfinite(y) AND isfinite(yhat)) AS ok FROM b)
SELECT run_id, series_id, model,
       avg(abs(yhat - y)) FILTER (WHERE ok) AS mae,
       avg((yhat - y) * (yhat - y)) FILTER (WHERE ok) AS mse,
       count(*) FILTER (WHERE ok) AS n_scored,
       count(*) FILTER (WHERE NOT ok) AS n_unscored
FROM s GROUP BY run_id, series_id, model
"""

RUN_SMAPE = f"""
WITH b AS ({FORECASTS_WITH_ACTUALS}),
o AS (
  SELECT run_id, origin_ds,
         CASE WHEN count(*) FILTER (WHERE y + yhat = 0) > 0 THEN NULL
              ELSE 200 * avg(abs(y - yhat) / abs(y + yhat)) END AS s
  FROM b WHERE y IS NOT NULL AND yhat IS NOT NULL GROUP BY run_id, origin_ds
)
SELECT run_id, avg(s) AS smape, count(*) AS n_origins, count(*) FILTER (WHERE s IS NULL) AS n_undefined
FROM o GROUP BY run_id
"""

RUN_MASE = f"""
WITH b AS ({FORECASTS_WITH_ACTUALS}),
r AS (
  SELECT b.*, (SELECT r2.y FROM resampled r2 WHERE r2.series_id = b.series_id AND r2.ds < b.ds
               ORDER BY r2.ds DESC LIMIT 1) AS naive
  FROM b WHERE y IS NOT NULL AND yhat IS NOT NULL
),
o AS (
  SELECT run_id, origin_ds,
         CASE WHEN avg(abs(y - naive)) = 0 THEN NULL ELSE avg(abs(y - yhat)) / avg(abs(y - naive)) END AS m
  FROM r WHERE naive IS NOT NULL GROUP BY run_id, origin_ds
)
SELECT run_id, avg(m) AS mase, count(*) AS n_origins, count(*) FILTER (WHERE m IS NULL) AS n_undefined
FROM o GROUP BY run_id
"""

RUN_ESTIMATION_SHARES = f"""
WITH b AS ({FORECASTS_WITH_ACTUALS}),
o AS (
  SELECT run_id, origin_ds, avg(CASE WHEN y > yhat THEN 1.0 ELSE 0.0 END) AS u,
         avg(CASE WHEN y < yhat THEN 1.0 ELSE 0.0 END) AS v
  FROM b WHERE y IS NOT NULL AND yhat IS NOT NULL GROUP BY run_id, origin_ds
)
SELECT run_id, avg(u) AS mues, avg(v) AS moes, count(*) AS n_origins FROM o GROUP BY run_id
"""

RUN_ACCURACY_SHARES = f"""
WITH b AS ({FORECASTS_WITH_ACTUALS}),
o AS (
  SELECT run_id, origin_ds,
    CASE WHEN count(*) FILTER (WHERE y > yhat AND y = 0) > 0 THEN NULL
         WHEN count(*) FILTER (WHERE y > yhat) = 0 THEN 0.0
         ELSE avg(abs(y - yhat) / abs(y)) FILTER (WHERE y > yhat) END AS muas,
    CASE WHEN count(*) FILTER (WHERE y < yhat AND y = 0) > 0 THEN NULL
         WHEN count(*) FILTER (WHERE y < yhat) = 0 THEN 0.0
         ELSE avg(abs(y - yhat) / abs(y)) FILTER (WHERE y < yhat) END AS moas
  FROM b WHERE y IS NOT NULL AND yhat IS NOT NULL GROUP BY run_id, origin_ds
)
SELECT run_id, avg(muas) AS muas, avg(moas) AS moas,
       count(*) FILTER (WHERE muas IS NULL) + count(*) FILTER (WHERE moas IS NULL) AS n_undefined
FROM o GROUP BY run_id
"""

RUN_STEP_ERRORS = f"""
WITH b AS ({FORECASTS_WITH_ACTUALS}),
s AS (SELECT *, (y IS NOT NULL AND yhat IS NOT NULL AND isfinite(y) AND isfinite(yhat)) AS ok FROM b)
SELECT run_id, step, 'MAE-' || step AS metric_name,
       avg(abs(yhat - y)) FILTER (WHERE ok) AS mae, avg((yhat - y) * (yhat - y)) FILTER (WHERE ok) AS mse,
       count(*) FILTER (WHERE ok) AS n_scored
FROM s GROUP BY run_id, step
UNION ALL
SELECT run_id, NULL, 'MAE', avg(abs(yhat - y)) FILTER (WHERE ok), avg((yhat - y) * (yhat - y)) FILTER (WHERE ok),
       count(*) FILTER (WHERE ok)
FROM s GROUP BY run_id
"""

SPLIT_SCORES = """
SELECT score_id, split_part(label, '_', 1) AS metric, split_part(label, '_', 2) AS model,
       CASE WHEN strpos(label, '_') = 0 OR strpos(substr(label, strpos(label, '_') + 1), '_') = 0 THEN NULL
            ELSE substr(label, strpos(label, '_') + strpos(substr(label, strpos(label, '_') + 1), '_') + 1) END AS method,
       regexp_replace(series_file, '\\.csv$', '') AS series_id, value
FROM published_scores
"""

SCORE_MEANS = f"""
WITH r AS ({SPLIT_SCORES})
SELECT metric, method, regexp_extract(series_id, '^(.*)_', 1) AS usecase, model,
       CASE WHEN count(*) FILTER (WHERE value = 'inf'::DOUBLE) > 0 THEN 'inf'::DOUBLE
            ELSE avg(value) FILTER (WHERE NOT isnan(value)) END AS mean_value,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS n_values,
       count(*) FILTER (WHERE isnan(value)) AS n_nan
FROM r GROUP BY ALL
"""

HUMAN_SERIES = """
SELECT series_id, CAST(regexp_extract(series_id, '^human_([0-9]+)$', 1) AS BIGINT) AS series_no, freq
FROM series_registry WHERE regexp_full_match(series_id, 'human_[0-9]+')
"""

FIRST_TEN_HUMAN_SERIES = f"""
SELECT series_id, series_no, CAST(row_number() OVER (ORDER BY series_no, series_id) AS INTEGER) AS rank
FROM ({HUMAN_SERIES}) QUALIFY rank <= 10
"""

SERIES_PERIODS = """
SELECT r.series_id, r.usecase, r.series_no,
       CASE WHEN strpos('economics', r.usecase) > 0 THEN c.economics
            WHEN strpos('finance', r.usecase) > 0 THEN c.finance
            WHEN strpos('human_access', r.usecase) > 0 THEN c.human_access
            WHEN strpos('nature_and_demographic', r.usecase) > 0 THEN c.nature_and_demographic END AS period
FROM series_registry r LEFT JOIN period_catalog c USING (series_no)
"""

ONESTEP_SETTINGS = f"""
WITH p AS ({SERIES_PERIODS}), n AS (SELECT series_id, count(*) AS n_rows FROM resampled GROUP BY series_id)
SELECT series_id, period, period AS n_lags,
       CASE WHEN period = 4 THEN 'Q' WHEN period = 12 THEN 'M' WHEN period IN (7, 52) THEN 'W'
            WHEN period IN (24, 96) THEN 'H' ELSE 'D' END AS freq_code,
       1 AS n_forecasts, n_rows
FROM p JOIN n USING (series_id) WHERE period IS NOT NULL
"""


def with_resampled(sql: str) -> str:
    """Make a statement self-contained by defining ``clean`` and ``resampled`` inline."""
    body = sql.strip()
    head = f"resampled AS ({RESAMPLED_SERIES})"
    if body[:4].upper() == "WITH":
        return with_clean(f"WITH {head}, {body[4:]}")
    return with_clean(f"WITH {head} {body}")
