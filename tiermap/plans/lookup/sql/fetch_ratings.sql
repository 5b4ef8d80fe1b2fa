SELECT nullif(provider_id, '') AS provider_id, rating, reviews_count, 'google_places_v1' AS rating_source,
    places_id, run_date::DATE AS fetched_at
FROM {{looked_up_providers}}
WHERE is_current AND outcome = 'matched'
