-- Keys that exist after replaying notifications in event-time order.
SELECT key, size, etag, event_time FROM (
  SELECT DISTINCT event_id, event_time, event_name, key, size, etag FROM landings
) e
QUALIFY row_number() OVER (PARTITION BY key ORDER BY event_time DESC, event_id DESC) = 1
   AND starts_with(event_name, 'ObjectCreated:')
