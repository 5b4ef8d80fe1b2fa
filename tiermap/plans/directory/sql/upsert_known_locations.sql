SELECT provider_id, place_id, lat, lon, run_date,
    min(run_date) OVER (PARTITION BY provider_id) AS first_located,
    run_date < (SELECT max(run_date) FROM location_snapshots) AS carried_over
FROM {{valid_locations}}
WHERE provider_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY run_date DESC, lat, lon, place_id) = 1
