-- Per file version: distinct lines, last line number, landing window and distinct trimmed series.
SELECT file_key, published_at, count(DISTINCT line_no) AS n_lines, max(line_no) AS max_line_no,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       count(DISTINCT (regexp_replace(series_id, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'))) AS n_series
FROM series_obs GROUP BY file_key, published_at
