-- Per file version: rows, distinct line numbers and line numbers read more than once.
SELECT file_key, published_at, sum(c) AS n_rows, count(*) AS n_lines, count(*) FILTER (WHERE c > 1) AS n_repeated
FROM (SELECT file_key, published_at, line_no, count(*) AS c FROM series_obs GROUP BY ALL) x
GROUP BY file_key, published_at
