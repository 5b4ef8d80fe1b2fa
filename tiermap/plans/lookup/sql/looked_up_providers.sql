-- The rows of all snapshots with the outcome of their run's search and details calls.
WITH answers AS (
    SELECT run_date, text_query, outcome, detail, nullif(places_id, '') AS places_id, rating, reviews_count
    FROM {{judged_searches}}
    QUALIFY row_number() OVER (PARTITION BY run_date, text_query ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT *,
    run_date = max(run_date) OVER () AS is_current,
    MAP {
        'lat': if(json_type(details, '$.location.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
            details ->> '$.location.latitude', NULL),
        'lon': if(json_type(details, '$.location.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
            details ->> '$.location.longitude', NULL)
    } AS point,
    map_from_entries([
        (name, if(json_type(details, '$.' || name) = 'VARCHAR', nullif(details ->> name, ''), NULL))
        FOR name IN ['formatted_address', 'street', 'city', 'state', 'postal_code', 'phone', 'website']
    ]) AS texts
FROM {{search_texts}} AS listed
LEFT JOIN answers USING (run_date, text_query)
LEFT JOIN {{last_details}} AS detailed USING (run_date, places_id)
