SELECT * FROM {{typed_locations}} WHERE run_date = (SELECT max(run_date) FROM location_snapshots)
