-- Lenient profile: raw ids and periods, plain-decimal year and value, nothing dropped.
SELECT file_key, published_at, line_no, series_id, year, period, CAST(value_exact AS DOUBLE) AS value
FROM (SELECT file_key, published_at, line_no, series_id, period,
         CASE WHEN regexp_full_match(year_t, '[+-]?[0-9]+(\.0+)?') THEN CAST(CAST(year_t AS DECIMAL(38,0)) AS BIGINT) END AS year,
         CASE WHEN regexp_full_match(value_t, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(value_t AS DECIMAL(38,12)) END AS value_exact
  FROM (SELECT file_key, published_at, line_no, series_id, period,
               nullif(regexp_replace(year, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS year_t, nullif(regexp_replace(value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS value_t FROM series_obs)) c
