-- All location rows with numeric coordinates, and the original text in raw_lat and raw_lon.
SELECT * REPLACE (if(isfinite(numbers[1]), numbers[1], NULL) AS lat, if(isfinite(numbers[2]), numbers[2], NULL) AS lon)
FROM (
    SELECT *, lat AS raw_lat, lon AS raw_lon,
        [
            try_cast(regexp_extract(trim(given, ' '), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
            FOR given IN [lat, lon]
        ] AS numbers
    FROM location_snapshots
)
