-- The location rows of all runs that have a valid point, with its distance from the city centre.
SELECT *,
    2 * 6371008.8 / 1609.344 * asin(sqrt(least(1,
        sin(radians(lat - 44.9778) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(44.9778)) * sin(radians(lon % 360 + 93.2650) / 2) ^ 2
    ))) AS distance_mi
FROM {{parsed_locations}}
WHERE abs(lat) <= 90 AND lon IS NOT NULL
