SELECT provider_id, rating, reviews_count, rating_source, fetched_at, run_date
FROM {{ranked_history}}
WHERE rn = 1 AND provider_id IS NOT NULL
