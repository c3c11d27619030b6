-- Per landing: valid when status 200 and the body is JSON with an array under "data".
SELECT landing_id, key, reason IS NULL AS valid, reason FROM (
  SELECT landing_id, key,
         CASE WHEN http_status <> 200 THEN 'status'
              WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
              WHEN coalesce(json_type(body, '$.data'), '') <> 'ARRAY' THEN 'no_data' END AS reason
  FROM population_docs
) v
