WITH calendar AS (
    SELECT unnest(generate_series(min(run_date)::DATE, max(run_date)::DATE, INTERVAL 1 DAY))::DATE AS calendar_day
    FROM rating_history
)
SELECT calendar_day, tier, count(provider_id) AS provider_count
FROM (SELECT calendar_day, unnest(['Gold', 'Silver', 'Bronze']) AS tier FROM calendar) AS grid
LEFT JOIN {{tier_days}} AS days USING (calendar_day, tier)
GROUP BY ALL
