-- Quarterly values without the mean distance of their quarter from the moving average over a year.
WITH clean AS (
SELECT series_id, year, period, CAST(value_exact AS DOUBLE) AS value
FROM (SELECT series_id, year, period, value_exact FROM (SELECT file_key, published_at, line_no, series_id, period, raw_value,
         CASE WHEN regexp_full_match(year_t, '[+-]?[0-9]+(\.0+)?') THEN CAST(CAST(year_t AS DECIMAL(38,0)) AS BIGINT) END AS year,
         CASE WHEN regexp_full_match(value_t, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(value_t AS DECIMAL(38,12)) END AS value_exact
  FROM (SELECT file_key, published_at, line_no, value AS raw_value,
               nullif(regexp_replace(series_id, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS series_id, nullif(regexp_replace(year, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS year_t,
               nullif(regexp_replace(period, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS period, nullif(regexp_replace(value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS value_t
        FROM series_obs)) l
  WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value_exact IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, year, period ORDER BY published_at DESC, file_key DESC, line_no DESC) = 1) k
), q AS (SELECT *, year * 4 + CAST(period[3:3] AS INT) AS n FROM clean WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
), t AS (
  SELECT c.*, (a.value + 2 * b.value + 2 * c.value + 2 * d.value + e.value) / 8 AS trend
  FROM q c LEFT JOIN q a ON a.series_id = c.series_id AND a.n = c.n - 2 LEFT JOIN q b ON b.series_id = c.series_id AND b.n = c.n - 1
  LEFT JOIN q d ON d.series_id = c.series_id AND d.n = c.n + 1 LEFT JOIN q e ON e.series_id = c.series_id AND e.n = c.n + 2
), raw AS (SELECT series_id, period, avg(value - trend) AS factor FROM t GROUP BY ALL
), mean AS (SELECT series_id, avg(factor) AS mean FROM raw GROUP BY series_id HAVING count(factor) = 4)
SELECT series_id, year, period, value, trend, factor - mean AS seasonal, value - (factor - mean) AS adjusted
FROM t JOIN raw USING (series_id, period) LEFT JOIN mean USING (series_id)
