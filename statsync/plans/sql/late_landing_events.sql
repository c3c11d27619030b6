-- Events first received more than an hour after they happened.
SELECT event_id, key, event_name,
       CAST(trunc((epoch_us(first_received) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT event_id, max(key) AS key, max(event_name) AS event_name, max(event_time) AS event_time,
             min(received_at) AS first_received FROM landings GROUP BY event_id) e
WHERE epoch_us(first_received) - epoch_us(event_time) > 3600000000
