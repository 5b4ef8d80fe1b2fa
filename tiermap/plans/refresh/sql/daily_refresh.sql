-- The exported map, with the run's own outputs standing in for the three input tables.
WITH run_providers AS (
    SELECT nullif(provider_id, '') AS provider_id, display_name, category, website, phone, city, 'today' AS run_date
    FROM {{fill_contacts}}
),
run_history AS {{refreshed_history}},
run_locations AS (SELECT * REPLACE (lat::VARCHAR AS lat, lon::VARCHAR AS lon) FROM {{fetch_locations}})
SELECT * FROM (
    WITH provider_snapshots AS (FROM run_providers),
        rating_history AS (FROM run_history),
        location_snapshots AS (FROM run_locations)
    SELECT * FROM {{export_provider_map}}
)
