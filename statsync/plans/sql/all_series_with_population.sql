-- Every series' Q01 values with one nation's population of the same year.
WITH docs AS (
  SELECT landing_id, landed_at, body FROM population_docs
  WHERE http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body, '$.data') = 'ARRAY'
), recs AS (
  SELECT landing_id, landed_at, position, json_extract(body, '$.data[' || position || ']') AS rec
  FROM (SELECT landing_id, landed_at, body, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS position FROM docs) d
), kv AS (
  SELECT landing_id, position, k, json_extract(rec, '$."' || k || '"') AS v
  FROM (SELECT landing_id, position, rec, unnest(json_keys(rec)) AS k FROM recs WHERE json_type(rec) = 'OBJECT') o
), f AS (
  SELECT landing_id, position, replace(lower(regexp_replace(k, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')), ' ', '_') AS name, v, json_type(v) AS t,
         CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(CAST(v AS VARCHAR) AS DECIMAL(38,9))
              WHEN json_type(v) = 'VARCHAR' AND regexp_full_match(regexp_replace((v->>'$'), '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(regexp_replace((v->>'$'), '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DECIMAL(38,9)) END AS num
  FROM kv
), junk AS (
  SELECT DISTINCT landing_id FROM f
  WHERE name IN ('year', 'population') AND t <> 'NULL' AND num IS NULL
), fields AS (
  SELECT landing_id, position,
         max(v->>'$') FILTER (WHERE name = 'nation_id' AND t <> 'NULL') AS nation_id,
         max(v->>'$') FILTER (WHERE name = 'nation' AND t <> 'NULL') AS nation,
         max(num) FILTER (WHERE name = 'year') AS year,
         max(num) FILTER (WHERE name = 'population') AS population
  FROM f GROUP BY landing_id, position
), accepted AS (
  SELECT landing_id, landed_at FROM docs WHERE landing_id NOT IN (SELECT landing_id FROM junk)
), records AS (
  SELECT r.landing_id, a.landed_at, r.position,
         regexp_replace(x.nation_id, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS nation_id, regexp_replace(x.nation, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS nation,
         CAST(trunc(x.year) AS BIGINT) AS year, CAST(trunc(x.population) AS BIGINT) AS population
  FROM recs r JOIN accepted a USING (landing_id)
  LEFT JOIN fields x ON x.landing_id = r.landing_id AND x.position = r.position
), latest AS (
  SELECT arg_max(landing_id, (landed_at, landing_id)) AS landing_id FROM accepted
), clean AS (SELECT series_id, year, period, value_exact FROM (SELECT file_key, published_at, line_no, series_id, period, raw_value,
         CASE WHEN regexp_full_match(year_t, '[+-]?[0-9]+(\.0+)?') THEN CAST(CAST(year_t AS DECIMAL(38,0)) AS BIGINT) END AS year,
         CASE WHEN regexp_full_match(value_t, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(value_t AS DECIMAL(38,12)) END AS value_exact
  FROM (SELECT file_key, published_at, line_no, value AS raw_value,
               nullif(regexp_replace(series_id, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS series_id, nullif(regexp_replace(year, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS year_t,
               nullif(regexp_replace(period, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS period, nullif(regexp_replace(value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS value_t
        FROM series_obs)) l
  WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value_exact IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, year, period ORDER BY published_at DESC, file_key DESC, line_no DESC) = 1), nation AS (SELECT year, population FROM records WHERE landing_id = (SELECT landing_id FROM latest)
      AND nation_id = 'NX-01' AND year IS NOT NULL AND population IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY position DESC) = 1)
SELECT c.series_id, c.year, c.period, CAST(c.value_exact AS DOUBLE) AS value, n.population
FROM clean c LEFT JOIN nation n ON n.year = c.year
WHERE c.period = 'Q01'
