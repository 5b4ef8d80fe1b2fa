SELECT run_date, nullif(COLUMNS(* EXCLUDE (run_date, seeded)), ''), seeded
FROM (
    SELECT *, false AS seeded FROM provider_snapshots
    UNION ALL BY NAME
    SELECT *, true AS seeded,
        unnest((SELECT list(DISTINCT run_date) FROM rating_history ANTI JOIN provider_snapshots USING (run_date)))
            AS run_date
    FROM fallback_providers
)
