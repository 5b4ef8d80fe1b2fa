-- Every provider on every snapshot date, with its entry then and before; null where it was not listed.
WITH entries AS (
    SELECT provider_id, run_date, [display_name, category, website, phone, city] AS entry
    FROM provider_snapshots
    WHERE provider_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY provider_id, run_date ORDER BY display_name, category, website, phone, city
    ) = 1
)
SELECT provider_id, run_date, entry, lag(entry) OVER (PARTITION BY provider_id ORDER BY run_date) AS earlier
FROM (
    SELECT provider_id, unnest((SELECT list(DISTINCT run_date) FROM provider_snapshots)) AS run_date
    FROM (SELECT DISTINCT provider_id FROM entries)
) AS grid
LEFT JOIN entries USING (provider_id, run_date)
