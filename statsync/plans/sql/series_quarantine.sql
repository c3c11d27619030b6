-- Distinct raw lines rejected by the clean rules, with the first failing field.
SELECT DISTINCT file_key, published_at, line_no,
       CASE WHEN series_id IS NULL THEN 'series_id' WHEN year IS NULL THEN 'year'
            WHEN period IS NULL THEN 'period' ELSE 'value' END AS reason,
       raw_value
FROM (SELECT file_key, published_at, line_no, series_id, period, raw_value,
         CASE WHEN regexp_full_match(year_t, '[+-]?[0-9]+(\.0+)?') THEN CAST(CAST(year_t AS DECIMAL(38,0)) AS BIGINT) END AS year,
         CASE WHEN regexp_full_match(value_t, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(value_t AS DECIMAL(38,12)) END AS value_exact
  FROM (SELECT file_key, published_at, line_no, value AS raw_value,
               nullif(regexp_replace(series_id, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS series_id, nullif(regexp_replace(year, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS year_t,
               nullif(regexp_replace(period, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS period, nullif(regexp_replace(value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS value_t
        FROM series_obs)) l
WHERE series_id IS NULL OR year IS NULL OR period IS NULL OR value_exact IS NULL
