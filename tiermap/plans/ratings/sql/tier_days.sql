-- The tier of each provider on every day from its first rating to the newest run.
SELECT provider_id, tier, fetched_at, unnest(range(fetched_at, until, INTERVAL 1 DAY))::DATE AS calendar_day
FROM (
    SELECT *,
        least(
            lead(fetched_at) OVER (PARTITION BY provider_id ORDER BY fetched_at),
            (SELECT max(run_date)::DATE + 1 FROM rating_history)
        ) AS until
    FROM {{daily_ratings}}
)
