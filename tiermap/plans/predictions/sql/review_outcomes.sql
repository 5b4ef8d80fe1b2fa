-- The providers that get a forecast, with their last known and their real review count.
WITH days AS (
    SELECT provider_id, fetched_at, max(reviews_count) AS reviews,
        fetched_at <= (SELECT max(run_date)::DATE - 56 FROM rating_history) AS is_known
    FROM rating_history
    WHERE source = 'google_places' AND provider_id IS NOT NULL AND reviews_count >= 0
    GROUP BY provider_id, fetched_at
)
SELECT provider_id, arg_max(reviews, fetched_at) FILTER (is_known) AS last_known,
    max(fetched_at) AS target_day, arg_max(reviews, fetched_at) AS actual_count
FROM days
GROUP BY ALL
HAVING count(*) FILTER (is_known) >= 5 AND bool_or(NOT is_known)
