SELECT provider_id, (row_number() OVER (PARTITION BY provider_id ORDER BY run_date))::INT AS version_no,
    entry[1] AS display_name, entry[2] AS category, entry[3] AS website, entry[4] AS phone, entry[5] AS city,
    run_date::DATE AS valid_from, next_change::DATE AS valid_to
FROM (
    SELECT *, lead(run_date) OVER (PARTITION BY provider_id ORDER BY run_date) AS next_change
    FROM {{entry_grid}}
    WHERE entry IS DISTINCT FROM earlier
)
WHERE entry IS NOT NULL
