SELECT provider_id, min(fetched_at) AS first_day, max(fetched_at) AS last_day, rating, reviews_count,
    count(*) AS day_count
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY provider_id ORDER BY fetched_at)
        - row_number() OVER (PARTITION BY provider_id, rating, reviews_count ORDER BY fetched_at) AS stretch
    FROM {{daily_ratings}}
)
GROUP BY provider_id, rating, reviews_count, stretch
