-- Events in order of time, cut behind every population landing.
WITH events AS (
  SELECT * FROM landings QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), marked AS (
  SELECT *, event_name LIKE 'ObjectCreated:%' AS created, event_name LIKE 'ObjectCreated:%' AND key LIKE '%population.json' AS marker FROM events
), runs AS (
  SELECT *, coalesce(sum(CAST(marker AS INT)) OVER (PARTITION BY bucket ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM marked
)
SELECT bucket, max(event_id) FILTER (WHERE marker) AS marker_event_id, min(event_time) AS started_at, max(event_time) FILTER (WHERE marker) AS finished_at,
       count(*) FILTER (WHERE created) AS n_created, count(*) FILTER (WHERE event_name LIKE 'ObjectRemoved:%') AS n_removed,
       count(DISTINCT key) AS n_keys, CAST(coalesce(sum(size) FILTER (WHERE created), 0) AS BIGINT) AS bytes_created
FROM runs GROUP BY bucket, run
