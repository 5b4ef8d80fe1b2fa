WITH runs AS (
    SELECT run_date FROM provider_snapshots
    INTERSECT SELECT run_date FROM search_responses
    INTERSECT SELECT run_date FROM detail_responses
)
SELECT * FROM {{typed_locations}} WHERE source IS DISTINCT FROM 'places_details' OR run_date NOT IN (FROM runs)
UNION ALL
SELECT nullif(provider_id, ''), places_id, texts['formatted_address'], texts['street'], texts['city'], texts['state'],
    texts['postal_code'], point['lat']::DOUBLE, point['lon']::DOUBLE, 'places_details', run_date
FROM {{looked_up_providers}}
WHERE details IS NOT NULL
