-- The best-year report computed anew for every moment at which a file version was published; equal neighbours are merged.
WITH lines AS (
  SELECT * FROM (SELECT file_key, published_at, line_no, series_id, period, raw_value,
         CASE WHEN regexp_full_match(year_t, '[+-]?[0-9]+(\.0+)?') THEN CAST(CAST(year_t AS DECIMAL(38,0)) AS BIGINT) END AS year,
         CASE WHEN regexp_full_match(value_t, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(value_t AS DECIMAL(38,12)) END AS value_exact
  FROM (SELECT file_key, published_at, line_no, value AS raw_value,
               nullif(regexp_replace(series_id, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS series_id, nullif(regexp_replace(year, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS year_t,
               nullif(regexp_replace(period, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS period, nullif(regexp_replace(value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS value_t
        FROM series_obs)) l
  WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value_exact IS NOT NULL
), moments AS (SELECT DISTINCT series_id, published_at AS moment FROM lines
), kept AS (
  SELECT series_id, moment, year, period, value_exact FROM moments JOIN lines USING (series_id) WHERE published_at <= moment
  QUALIFY row_number() OVER (PARTITION BY series_id, moment, year, period ORDER BY published_at DESC, file_key DESC, line_no DESC) = 1
), best AS (
  SELECT * FROM (SELECT series_id, moment, year, sum(value_exact) AS total FROM kept GROUP BY series_id, moment, year) t
  QUALIFY row_number() OVER (PARTITION BY series_id, moment ORDER BY total DESC, year) = 1
), changes AS (
  SELECT * FROM best WINDOW w AS (PARTITION BY series_id ORDER BY moment)
  QUALIFY lag(year) OVER w IS DISTINCT FROM year OR lag(total) OVER w IS DISTINCT FROM total
)
SELECT series_id, moment AS valid_from, lead(moment) OVER (PARTITION BY series_id ORDER BY moment) AS valid_to, year, CAST(total AS DOUBLE) AS value FROM changes
