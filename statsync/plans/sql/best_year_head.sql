-- The first five rows of the best-year report by series id.
SELECT series_id, year, CAST(total AS DOUBLE) AS value FROM (
  SELECT series_id, year, sum(value_exact) AS total FROM (SELECT series_id, year, period, value_exact FROM (SELECT file_key, published_at, line_no, series_id, period, raw_value,
         CASE WHEN regexp_full_match(year_t, '[+-]?[0-9]+(\.0+)?') THEN CAST(CAST(year_t AS DECIMAL(38,0)) AS BIGINT) END AS year,
         CASE WHEN regexp_full_match(value_t, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(value_t AS DECIMAL(38,12)) END AS value_exact
  FROM (SELECT file_key, published_at, line_no, value AS raw_value,
               nullif(regexp_replace(series_id, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS series_id, nullif(regexp_replace(year, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS year_t,
               nullif(regexp_replace(period, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS period, nullif(regexp_replace(value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS value_t
        FROM series_obs)) l
  WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value_exact IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, year, period ORDER BY published_at DESC, file_key DESC, line_no DESC) = 1) k GROUP BY series_id, year
) t
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY total DESC, year ASC) = 1
ORDER BY series_id COLLATE "C" LIMIT 5
