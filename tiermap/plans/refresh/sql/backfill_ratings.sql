WITH runs AS (SELECT run_date FROM provider_snapshots INTERSECT SELECT run_date FROM search_responses)
SELECT * FROM {{landed_history}} WHERE source IS DISTINCT FROM 'google_places' OR run_date NOT IN (FROM runs)
UNION ALL BY NAME
SELECT nullif(provider_id, '') AS provider_id, rating, reviews_count, 'google_places_v1' AS rating_source,
    places_id, run_date::DATE AS fetched_at, 'google_places' AS source, run_date
FROM {{looked_up_providers}}
WHERE outcome = 'matched'
