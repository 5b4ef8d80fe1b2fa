SELECT provider_id, fetched_at, rating, reviews_count, rating_source, tier
FROM {{ranked_history}}
WHERE provider_id IS NOT NULL AND fetched_at IS NOT NULL
QUALIFY rn = min(rn) OVER (PARTITION BY provider_id, fetched_at)
