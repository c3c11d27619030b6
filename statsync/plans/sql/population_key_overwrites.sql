-- Store keys written by more than one population landing.
SELECT key, count(*) AS n_landings, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       arg_max(landing_id, (landed_at, landing_id)) AS last_landing_id
FROM population_docs GROUP BY key HAVING count(*) >= 2
