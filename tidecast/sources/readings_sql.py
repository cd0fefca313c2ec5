"""Plain-SQL statements (DuckDB dialect) of what the readings views return.

They state the rules of :mod:`tidecast.sources.readings` row by row, over the
raw tables registered as views under their own names, and serve as
independent checks of the Spark plans.
"""

# The parsed observation time of a raw reading, or NULL.
PARSED_READINGS = r"""
SELECT *,
  CASE
    WHEN regexp_full_match(trim(ds_text), '\d{4}-\d{2}-\d{2}')
      THEN try_strptime(trim(ds_text), '%Y-%m-%d')
    WHEN regexp_full_match(trim(ds_text), '\d{8}')
      THEN try_strptime(trim(ds_text), '%Y%m%d')
    WHEN regexp_full_match(trim(ds_text), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
      THEN try_strptime(replace(trim(ds_text), 'T', ' '), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(trim(ds_text), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\.\d{1,6}')
      THEN try_strptime(replace(trim(ds_text), 'T', ' '), '%Y-%m-%d %H:%M:%S.%f')
  END AS ds,
  CASE WHEN isnan(y) OR isinf(y) THEN NULL ELSE y END AS y_clean
FROM readings
"""

COERCED_READINGS = f"""
SELECT reading_id, series_id, ds, y_clean AS y FROM ({PARSED_READINGS})
"""

REJECTED_READINGS = f"""
WITH p AS ({PARSED_READINGS})
SELECT reading_id, series_id, ds_text,
  CASE
    WHEN series_id IS NULL THEN 'null_series'
    WHEN series_id NOT IN (SELECT series_id FROM series_registry) THEN 'unknown_series'
    WHEN ds_text IS NULL OR trim(ds_text) = '' THEN 'null_ds'
    WHEN regexp_full_match(trim(ds_text),
         '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})')
      THEN 'zoned_ds'
    WHEN ds IS NULL THEN 'bad_ds'
  END AS reason
FROM p
WHERE reason IS NOT NULL
"""

LATEST_CLEAN_READINGS = f"""
WITH p AS ({PARSED_READINGS}),
v AS (
  SELECT * FROM p
  WHERE series_id IN (SELECT series_id FROM series_registry) AND ds IS NOT NULL
)
SELECT series_id, ds, y_clean AS y, reading_id, ingested_at
FROM v
QUALIFY row_number() OVER (PARTITION BY series_id, ds
                           ORDER BY ingested_at DESC, reading_id DESC) = 1
"""
