-- One row per notification event with its first receipt and number of deliveries.
SELECT event_id, max(event_time) AS event_time, max(event_name) AS event_name, max(key) AS key,
       max(size) AS size, max(etag) AS etag, min(received_at) AS first_received, count(*) AS n_deliveries
FROM landings GROUP BY event_id
