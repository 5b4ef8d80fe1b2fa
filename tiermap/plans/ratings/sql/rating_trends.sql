SELECT * EXCLUDE (slope), if(abs(slope) < 1e-9, 0, slope) AS slope_per_30_days
FROM (
    SELECT provider_id, source, count(*) AS day_count, avg(stars) AS mean_rating,
        min(stars) AS min_rating, max(stars) AS max_rating,
        30 * regr_slope(stars, fetched_at - DATE '2025-01-01') AS slope
    FROM (
        SELECT provider_id, source, fetched_at, max(rating) AS stars
        FROM rating_history
        WHERE provider_id IS NOT NULL AND fetched_at IS NOT NULL AND rating BETWEEN 1 AND 5
        GROUP BY ALL
    )
    GROUP BY ALL
)
WHERE day_count >= 5
