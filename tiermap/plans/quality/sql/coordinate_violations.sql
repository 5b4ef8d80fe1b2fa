SELECT run_date, provider_id, place_id, raw_lat AS lat, raw_lon AS lon, reason
FROM {{judged_locations}}
WHERE reason IS NOT NULL
