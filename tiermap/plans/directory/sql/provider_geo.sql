SELECT provider_id, lat, lon, distance_mi
FROM {{valid_locations}}
WHERE run_date = (SELECT max(run_date) FROM location_snapshots)
