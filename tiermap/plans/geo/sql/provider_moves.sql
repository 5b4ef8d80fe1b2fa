WITH points AS (
    SELECT * FROM {{valid_locations}}
    QUALIFY row_number() OVER (PARTITION BY provider_id, run_date ORDER BY lat, lon) = 1
)
SELECT a.provider_id, a.run_date, b.run_date AS previous_run_date,
    2 * 6371008.8 / 1609.344 * asin(sqrt(least(1,
        sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon % 360 - b.lon % 360) / 2) ^ 2
    ))) AS moved_mi,
    CASE
        WHEN a.distance_mi <= 35 AND b.distance_mi > 35 THEN 'entered'
        WHEN a.distance_mi > 35 AND b.distance_mi <= 35 THEN 'left'
        ELSE 'none'
    END AS crossing
FROM points AS a
ASOF JOIN points AS b ON a.provider_id = b.provider_id AND a.run_date > b.run_date
WHERE moved_mi > 0.1
