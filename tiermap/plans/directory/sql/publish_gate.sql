SELECT count(*) AS row_count,
    count(DISTINCT provider_id) AS provider_count,
    count(*) FILTER (provider_id IS NULL) AS null_id_rows,
    row_count - provider_count - null_id_rows AS surplus_rows,
    count(*) FILTER (rating IS NULL) AS unrated_rows,
    count(*) FILTER (distance_mi IS NULL) AS unlocated_rows,
    count(*) FILTER (within_35_miles) AS nearby_rows
FROM {{provider_map}}
