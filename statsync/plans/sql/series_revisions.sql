-- Per observation: distinct lines, distinct values, first and last value in line order.
SELECT series_id, year, period, count(*) AS n_lines, count(DISTINCT value) AS n_values,
       arg_min(value, ord) AS first_value, arg_max(value, ord) AS last_value,
       arg_min(value, ord) <> arg_max(value, ord) AS changed
FROM (
  SELECT DISTINCT series_id, year, period, file_key, published_at, line_no,
         CAST(value_exact AS DOUBLE) AS value,
         strftime(published_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S.%f') || chr(1) || file_key || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0') AS ord
  FROM (SELECT file_key, published_at, line_no, series_id, period, raw_value,
         CASE WHEN regexp_full_match(year_t, '[+-]?[0-9]+(\.0+)?') THEN CAST(CAST(year_t AS DECIMAL(38,0)) AS BIGINT) END AS year,
         CASE WHEN regexp_full_match(value_t, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(value_t AS DECIMAL(38,12)) END AS value_exact
  FROM (SELECT file_key, published_at, line_no, value AS raw_value,
               nullif(regexp_replace(series_id, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS series_id, nullif(regexp_replace(year, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS year_t,
               nullif(regexp_replace(period, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS period, nullif(regexp_replace(value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS value_t
        FROM series_obs)) l
  WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value_exact IS NOT NULL
) d
GROUP BY series_id, year, period
