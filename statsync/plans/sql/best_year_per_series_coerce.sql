-- Lenient best year: raw ids, every line summed, an all-missing year sums to 0.
SELECT series_id, year, CAST(total AS DOUBLE) AS value FROM (
  SELECT series_id, year, coalesce(sum(value_exact), 0) AS total
  FROM (SELECT file_key, published_at, line_no, series_id, period,
         CASE WHEN regexp_full_match(year_t, '[+-]?[0-9]+(\.0+)?') THEN CAST(CAST(year_t AS DECIMAL(38,0)) AS BIGINT) END AS year,
         CASE WHEN regexp_full_match(value_t, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(value_t AS DECIMAL(38,12)) END AS value_exact
  FROM (SELECT file_key, published_at, line_no, series_id, period,
               nullif(regexp_replace(year, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS year_t, nullif(regexp_replace(value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS value_t FROM series_obs)) c WHERE series_id IS NOT NULL AND year IS NOT NULL GROUP BY series_id, year
) t
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY total DESC, year ASC) = 1
