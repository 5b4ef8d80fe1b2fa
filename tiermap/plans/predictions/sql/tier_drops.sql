-- The providers that get a probability of losing their tier, and whether they lost it.
WITH days AS (
    SELECT *, fetched_at <= (SELECT max(run_date)::DATE - 56 FROM rating_history) AS is_known
    FROM {{ranked_history}}
    WHERE source = 'google_places' AND provider_id IS NOT NULL
    QUALIFY rn = min(rn) OVER (PARTITION BY provider_id, fetched_at)
)
SELECT provider_id, known AS tier, later = 'Bronze' OR (known = 'Gold' AND later = 'Silver') AS dropped
FROM (
    SELECT provider_id, arg_max(tier, fetched_at) FILTER (is_known) AS known,
        arg_max(tier, fetched_at) FILTER (NOT is_known) AS later
    FROM days
    GROUP BY ALL
)
WHERE known != 'Bronze' AND later IS NOT NULL
