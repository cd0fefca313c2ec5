"""Plain-SQL statement (DuckDB dialect) of the closed-form trend fit.

It builds the normalized series itself and expects the clean readings as a
view ``clean`` (see :func:`tidecast.operators.prepare_sql.with_clean`).
"""

from tidecast.operators.prepare_sql import NORMALIZED_SERIES

LEVEL_AND_SLOPE = f"""
WITH normalized AS ({NORMALIZED_SERIES})
SELECT series_id, 'linear' AS growth,
       avg(y_scaled) - CASE WHEN var_pop(t) > 0 THEN covar_pop(t, y_scaled) / var_pop(t) ELSE 0 END * avg(t)
         AS intercept,
       CASE WHEN var_pop(t) > 0 THEN covar_pop(t, y_scaled) / var_pop(t) ELSE 0 END AS slope,
       count(*) AS n_rows,
       sqrt(greatest(var_pop(y_scaled) - CASE WHEN var_pop(t) > 0
            THEN covar_pop(t, y_scaled) * covar_pop(t, y_scaled) / var_pop(t) ELSE 0 END, 0)) AS rmse
FROM normalized GROUP BY series_id HAVING count(*) >= 2
"""
