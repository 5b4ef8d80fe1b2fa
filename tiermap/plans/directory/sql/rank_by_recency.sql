SELECT provider_id, rating, reviews_count, rating_source, fetched_at, rn FROM {{ranked_history}}
