SELECT *, row_number() OVER (ORDER BY last_fetched NULLS FIRST, provider_id) AS queue_no
FROM (
    SELECT provider_id, max(fetched_at) AS last_fetched, (max(listed.run_date)::DATE - max(fetched_at))::INT AS age_days
    FROM {{current_providers}} AS listed
    LEFT JOIN rating_history USING (provider_id)
    WHERE provider_id IS NOT NULL
    GROUP BY provider_id
)
WHERE age_days IS NULL OR age_days > 14
