WITH broken AS (
    SELECT provider_id, place_id, postal_code, reason,
        [
            CASE WHEN regexp_full_match(
                given[1], '\s*([+-]?\d+([.,]\d+)?\s*°?|\d+([.,]\d+)?\s*°?\s*' || given[2] || ')\s*'
            ) THEN try_cast(replace(regexp_extract(given[1], '[\d.,]+'), ',', '.') AS DOUBLE)
                * if(regexp_matches(given[1], '[-SW]'), -1, 1)
            END
            FOR given IN [[raw_lat, '[NS]'], [raw_lon, '[EW]']]
        ] AS degrees
    FROM {{judged_locations}}
    WHERE reason IS NOT NULL AND run_date = (SELECT max(run_date) FROM location_snapshots)
),
places AS (
    SELECT DISTINCT ON (place_id) place_id, lat, lon
    FROM {{valid_locations}}
    WHERE place_id != '' AND NOT (lat = 0 AND lon = 0)
    ORDER BY place_id, run_date DESC, lat, lon
)
SELECT provider_id, broken.place_id, reason,
    CASE
        WHEN abs(degrees[1]) <= 90 AND isfinite(degrees[2]) THEN 'reread'
        WHEN abs(degrees[2]) <= 90 AND isfinite(degrees[1]) THEN 'unswapped'
        WHEN places.lat IS NOT NULL THEN 'same_place'
        WHEN areas.lat IS NOT NULL THEN 'postal_area'
        ELSE 'none'
    END AS method,
    CASE method WHEN 'reread' THEN degrees[1] WHEN 'unswapped' THEN degrees[2] ELSE coalesce(places.lat, areas.lat)
    END AS lat,
    CASE method WHEN 'reread' THEN degrees[2] WHEN 'unswapped' THEN degrees[1] ELSE coalesce(places.lon, areas.lon)
    END AS lon
FROM broken
LEFT JOIN places ON places.place_id = broken.place_id
LEFT JOIN postal_areas AS areas ON areas.postal_code = left(broken.postal_code, 5)
