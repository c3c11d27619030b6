-- One trigger per distinct object-created event of a key ending in population.json.
SELECT event_id, max(key) AS key, max(event_time) AS event_time, min(received_at) AS first_received
FROM landings
WHERE starts_with(event_name, 'ObjectCreated:') AND ends_with(key, 'population.json')
GROUP BY event_id
