"""Plain-SQL statements (DuckDB dialect) of what the preparation steps return.

Each expects the clean readings as a view ``clean`` and the raw tables as views
under their own names; they are independent checks of the Spark plans in
:mod:`tidecast.operators.prepare`.
"""

def grid_floor(ds: str) -> str:
    """Grid point of the period holding ``ds``, for the frequency codes in use."""
    return f"""
CASE freq
  WHEN '5min' THEN make_timestamp((epoch_us({ds}) // 300000000) * 300000000)
  WHEN 'H' THEN make_timestamp((epoch_us({ds}) // 3600000000) * 3600000000)
  WHEN 'D' THEN make_timestamp((epoch_us({ds}) // 86400000000) * 86400000000)
  WHEN 'W' THEN CAST(CAST({ds} AS DATE) - CAST(dayofweek({ds}) AS INTEGER) AS TIMESTAMP)
  WHEN 'MS' THEN CAST(date_trunc('month', {ds}) AS TIMESTAMP)
  WHEN 'M' THEN CAST(last_day({ds}) AS TIMESTAMP)
  WHEN 'Q' THEN CAST(last_day(date_trunc('quarter', {ds}) + INTERVAL 2 MONTH) AS TIMESTAMP)
END
"""


RESAMPLED_SERIES = f"""
SELECT series_id, g AS ds, avg(y) AS y, count(*) AS n_readings
FROM (
  SELECT c.series_id, c.y, {grid_floor('c.ds')} AS g
  FROM clean c JOIN series_registry r USING (series_id)
  WHERE r.freq IS NOT NULL
)
WHERE g IS NOT NULL
GROUP BY series_id, g
"""

SERIES_STATUS = f"""
WITH s AS (
  SELECT c.series_id,
         count(*) AS n_rows,
         count(*) FILTER (WHERE c.y IS NULL) AS n_null_y,
         count(DISTINCT c.y) AS n_distinct_y,
         count(*) FILTER (WHERE c.ds <> {grid_floor('c.ds')}) AS n_off_grid
  FROM clean c JOIN series_registry r USING (series_id)
  GROUP BY c.series_id
)
SELECT r.series_id,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_null_y, 0) AS n_null_y,
       coalesce(n_distinct_y, 0) AS n_distinct_y, coalesce(n_off_grid, 0) AS n_off_grid,
       CASE WHEN r.freq IS NULL THEN 'no_freq'
            WHEN coalesce(n_rows, 0) = 0 THEN 'no_rows'
            WHEN n_null_y = n_rows THEN 'all_missing'
            WHEN n_distinct_y = 1 THEN 'constant'
            ELSE 'ok' END AS status
FROM series_registry r LEFT JOIN s USING (series_id)
"""

ROWS_WITH_TARGET = f"""
SELECT series_id, ds, y FROM ({RESAMPLED_SERIES}) WHERE y IS NOT NULL
"""

# Model input without lags: rows with a target of series whose status is ok.
PREPARED_WITHOUT_LAGS = f"""
SELECT series_id, ds, y, false AS imputed
FROM ({ROWS_WITH_TARGET})
WHERE series_id IN (SELECT series_id FROM ({SERIES_STATUS}) WHERE status = 'ok')
"""

INDEXED_SERIES = f"""
SELECT series_id, ds, row_number() OVER (PARTITION BY series_id ORDER BY ds) - 1 AS idx
FROM ({PREPARED_WITHOUT_LAGS})
"""

NAIVE_FORECAST = f"""
SELECT series_id, ds, y, lag(y) OVER (PARTITION BY series_id ORDER BY ds) AS yhat_naive
FROM ({PREPARED_WITHOUT_LAGS})
"""


def with_clean(sql: str) -> str:
    """Make a statement self-contained by defining the ``clean`` view inline."""
    from tidecast.sources.readings_sql import LATEST_CLEAN_READINGS
    body = sql.strip()
    if body[:4].upper() == "WITH":
        return f"WITH clean AS ({LATEST_CLEAN_READINGS}), {body[4:]}"
    return f"WITH clean AS ({LATEST_CLEAN_READINGS}) {body}"


# Summary of each prepared series' target: sorted values for the 'higher' quantiles.
TARGET_SUMMARY = f"""
SELECT series_id, count(*) AS n, count(DISTINCT y) AS nd, min(y) AS lo, max(y) AS hi,
       avg(y) AS mu, stddev_pop(y) AS sd, list_sort(list(y)) AS ys,
       epoch_us(min(ds)) AS t0, epoch_us(max(ds)) - epoch_us(min(ds)) AS span
FROM ({PREPARED_WITHOUT_LAGS}) GROUP BY series_id
"""

SERIES_SCALING = f"""
WITH s AS ({TARGET_SUMMARY}),
q AS (SELECT *, ys[CAST(ceil(0.95 * (n - 1)) AS BIGINT) + 1] AS q95 FROM s)
SELECT series_id, 'ds' AS "column", 'time' AS method, CAST(t0 AS DOUBLE) AS shift,
       CASE WHEN span = 0 THEN 1.0 ELSE CAST(span AS DOUBLE) END AS scale FROM q
UNION ALL
SELECT series_id, 'y', CASE WHEN nd = 2 THEN 'minmax' WHEN nd > 2 THEN 'soft' ELSE 'invalid' END,
       CASE WHEN nd >= 2 THEN lo ELSE 0.0 END,
       CASE WHEN nd = 2 THEN hi - lo WHEN nd > 2 THEN (CASE WHEN q95 - lo = 0 THEN hi - lo ELSE q95 - lo END)
            ELSE 1.0 END
FROM q
"""

SCALING_BY_METHOD = f"""
WITH s AS ({TARGET_SUMMARY}),
q AS (SELECT *, ys[CAST(ceil(0.95 * (n - 1)) AS BIGINT) + 1] AS q95,
             ys[CAST(ceil(0.90 * (n - 1)) AS BIGINT) + 1] AS q90 FROM s),
w AS (SELECT *, CASE WHEN q90 - lo = 0 THEN (hi - lo) / 1.25 ELSE q90 - lo END AS w1 FROM q)
SELECT series_id, 'minmax' AS method, lo AS shift, hi - lo AS scale FROM w
UNION ALL SELECT series_id, 'standardize', mu, sd FROM w
UNION ALL SELECT series_id, 'soft', lo, CASE WHEN q95 - lo = 0 THEN hi - lo ELSE q95 - lo END FROM w
UNION ALL SELECT series_id, 'soft1', lo - 0.125 * w1, 1.25 * w1 FROM w
"""

CUT_ROLES = f"""
SELECT series_id, ds, idx, CASE WHEN idx < n - floor(0.2 * n) THEN 'train' ELSE 'valid' END AS role
FROM (SELECT series_id, ds, row_number() OVER (PARTITION BY series_id ORDER BY ds) - 1 AS idx,
             count(*) OVER (PARTITION BY series_id) AS n
      FROM ({PREPARED_WITHOUT_LAGS}))
"""

HOLDOUT_ROLES = f"""
WITH x AS (
  SELECT series_id, ds, row_number() OVER (PARTITION BY series_id ORDER BY ds) - 1 AS idx,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM ({PREPARED_WITHOUT_LAGS})
),
c AS (SELECT *, n - 0 - 2 + 2 AS s FROM x),
v AS (SELECT *, greatest(1, floor(0.2 * s)) AS v FROM c),
k AS (SELECT *, s - v + 0 + 1 - 1 AS cut FROM v WHERE s - v >= 1)
SELECT series_id, ds, idx, 'train' AS role FROM k WHERE idx < cut
UNION ALL
SELECT series_id, ds, idx, 'valid' FROM k WHERE idx >= cut - 0
"""

NORMALIZED_SERIES = f"""
WITH sc AS ({SERIES_SCALING}), p AS ({PREPARED_WITHOUT_LAGS})
SELECT p.series_id, p.ds, (epoch_us(p.ds) - a.shift) / a.scale AS t, (p.y - b.shift) / b.scale AS y_scaled
FROM p JOIN sc a ON a.series_id = p.series_id AND a."column" = 'ds'
       JOIN sc b ON b.series_id = p.series_id AND b."column" = 'y'
"""

FOLD_ROLES = f"""
WITH x AS (
  SELECT series_id, ds, row_number() OVER (PARTITION BY series_id ORDER BY ds) - 1 AS idx,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM ({PREPARED_WITHOUT_LAGS})
),
a AS (SELECT *, n AS s FROM x),
b AS (SELECT *, greatest(1, floor(0.1 * s)) AS f FROM a),
c AS (SELECT *, floor(0.5 * f) AS o FROM b),
k AS (SELECT * FROM c WHERE o < f AND s - f - 4 * (f - o) >= f),
g AS (SELECT k.*, CAST(j AS INTEGER) AS fold, n - (4 - j) * (f - o) AS e FROM k, range(0, 5) t(j)),
h AS (SELECT *, e - f - 1 + 1 AS cut FROM g)
SELECT series_id, fold, 'train' AS role, ds, idx FROM h WHERE idx < cut
UNION ALL
SELECT series_id, fold, 'valid', ds, idx FROM h WHERE idx >= cut AND idx < e
"""

ENABLED_SEASONALITIES = f"""
WITH g AS (
  SELECT series_id, ds, epoch_us(ds) - epoch_us(lag(ds) OVER (PARTITION BY series_id ORDER BY ds)) AS gap
  FROM ({PREPARED_WITHOUT_LAGS})
),
s AS (
  SELECT series_id, (epoch_us(max(ds)) - epoch_us(min(ds))) / 86400000000.0 AS span,
         min(gap) FILTER (WHERE gap > 0) / 86400000000.0 AS spacing
  FROM g GROUP BY series_id
)
SELECT series_id, 'yearly' AS name, 365.25 AS period_days, 6 AS fourier_order FROM s WHERE span >= 730
UNION ALL SELECT series_id, 'weekly', 7.0, 3 FROM s WHERE span >= 14 AND spacing < 7
UNION ALL SELECT series_id, 'daily', 1.0, 6 FROM s WHERE span >= 2 AND spacing < 1
"""
