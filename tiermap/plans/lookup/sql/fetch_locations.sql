SELECT nullif(provider_id, '') AS provider_id, places_id AS place_id,
    texts['formatted_address'] AS formatted_address, texts['street'] AS street, texts['city'] AS city,
    texts['state'] AS state, texts['postal_code'] AS postal_code,
    point['lat']::DOUBLE AS lat, point['lon']::DOUBLE AS lon, 'places_details' AS source, run_date
FROM {{looked_up_providers}}
WHERE is_current AND details IS NOT NULL
