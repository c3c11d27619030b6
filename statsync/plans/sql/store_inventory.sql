-- Object count, bytes, empty objects and newest change per top-level key prefix.
SELECT CASE WHEN contains(key, '/') THEN split_part(key, '/', 1) ELSE '' END AS prefix,
       count(*) AS n_objects, sum(size) AS total_bytes, count(*) FILTER (WHERE size = 0) AS n_empty,
       max(last_modified) AS newest
FROM stored_objects GROUP BY 1
