-- The landed history after the newest snapshot's run has replaced its own partition.
WITH run AS (SELECT max(run_date) AS day FROM provider_snapshots)
SELECT * FROM {{landed_history}} WHERE source IS DISTINCT FROM 'google_places' OR run_date != (SELECT day FROM run)
UNION ALL BY NAME
SELECT *, 'google_places' AS source, (SELECT day FROM run) AS run_date FROM {{fetch_ratings}}
