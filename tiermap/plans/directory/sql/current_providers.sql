-- The newest snapshot of the directory.
SELECT * FROM provider_snapshots WHERE run_date = (SELECT max(run_date) FROM provider_snapshots)
