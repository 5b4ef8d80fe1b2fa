SELECT nullif(COLUMNS(['provider_id', 'place_id', 'formatted_address', 'street', 'city', 'state', 'postal_code']), ''),
    lat, lon, nullif(source, '') AS source, run_date
FROM {{parsed_locations}}
