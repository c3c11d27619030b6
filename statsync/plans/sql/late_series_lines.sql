-- Per file version with rows landing more than 24 hours after publication.
SELECT file_key, published_at,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(published_at) > 86400000000) AS n_late,
       count(*) AS n_rows,
       max(CAST(trunc((epoch_us(landed_at) - epoch_us(published_at)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM series_obs GROUP BY file_key, published_at
HAVING count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(published_at) > 86400000000) > 0
