-- Distinct events and their total size per UTC hour of event time and event type.
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, event_name,
       count(*) AS n_events, sum(size) AS total_size
FROM (SELECT event_id, max(event_time) AS event_time, max(event_name) AS event_name, max(size) AS size
      FROM landings GROUP BY event_id) e
GROUP BY 1, 2
