WITH days AS (
    SELECT provider_id, source, fetched_at, max(reviews_count) AS reviews_count
    FROM rating_history
    WHERE provider_id IS NOT NULL AND fetched_at IS NOT NULL AND reviews_count >= 0
    GROUP BY ALL
)
SELECT today.*, base.fetched_at AS base_day, today.reviews_count - base.reviews_count AS gained,
    gained / (today.fetched_at - base.fetched_at) AS gained_per_day
FROM days AS today
ASOF LEFT JOIN days AS base
    ON base.provider_id = today.provider_id AND base.source = today.source AND base.fetched_at <= today.fetched_at - 28
