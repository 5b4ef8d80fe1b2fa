WITH dates AS (
    SELECT as_of, (SELECT max(run_date) FROM location_snapshots WHERE run_date <= as_of) AS locations_run
    FROM (SELECT DISTINCT run_date AS as_of FROM provider_snapshots)
),
known AS (
    SELECT as_of, provider_id, rating, reviews_count, tier
    FROM dates JOIN {{ranked_history}} AS history ON history.run_date <= as_of
    QUALIFY rn = min(rn) OVER (PARTITION BY as_of, provider_id)
),
geo AS (
    SELECT as_of, provider_id, lat, lon, distance_mi
    FROM dates JOIN {{valid_locations}} AS located ON located.run_date = locations_run
)
SELECT as_of, provider_id, display_name, category, website, phone, rating, reviews_count,
    coalesce(tier, 'Bronze') AS tier, lat, lon, distance_mi, coalesce(distance_mi <= 35, false) AS within_35_miles
FROM (SELECT *, run_date AS as_of FROM provider_snapshots) AS listed
LEFT JOIN known USING (as_of, provider_id)
LEFT JOIN geo USING (as_of, provider_id)
