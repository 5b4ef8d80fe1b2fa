-- All location rows with the reason why they have no valid point; null if they have one.
SELECT *,
    CASE
        WHEN (trim(raw_lat, ' ') != '' AND lat IS NULL) OR (trim(raw_lon, ' ') != '' AND lon IS NULL) THEN 'unreadable'
        WHEN lat IS NULL AND lon IS NULL THEN 'missing'
        WHEN lat IS NULL OR lon IS NULL THEN 'partial'
        WHEN abs(lat) > 90 AND abs(lon) <= 90 THEN 'swapped'
        WHEN abs(lat) > 90 THEN 'out_of_range'
    END AS reason
FROM {{parsed_locations}}
