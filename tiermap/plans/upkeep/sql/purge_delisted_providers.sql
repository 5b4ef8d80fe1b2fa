WITH delisted AS (
    SELECT provider_id AS gone FROM provider_snapshots WHERE provider_id != ''
    EXCEPT
    SELECT provider_id FROM provider_snapshots
    WHERE run_date IN (SELECT DISTINCT run_date FROM provider_snapshots ORDER BY run_date DESC LIMIT 2)
), stored AS (
    SELECT 'providers' AS dataset, run_date, provider_id FROM provider_snapshots
    UNION ALL SELECT 'ratings', run_date, provider_id FROM rating_history
    UNION ALL SELECT 'locations', run_date, provider_id FROM location_snapshots
)
SELECT dataset, run_date, count(gone) AS deleted_rows, count(DISTINCT gone) AS deleted_providers,
    count(*) - count(gone) AS kept_rows
FROM stored LEFT JOIN delisted ON provider_id = gone
GROUP BY ALL
