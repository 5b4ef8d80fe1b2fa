-- A point is inside a polygon if it lies on an edge or if the edges wind around it.
WITH points AS (
    SELECT provider_id, lat, lon, postal_code,
        if(lon >= -180 AND lon < 180, lon, (lon % 360 + 540) % 360 - 180) AS x
    FROM {{valid_locations}}
    WHERE run_date = (SELECT max(run_date) FROM location_snapshots)
),
edges AS (
    SELECT postal_code AS code, unnest(boundary) AS p, unnest(boundary[2:] || boundary[:1]) AS q FROM postal_areas
),
sides AS (
    SELECT *, (q.lon - p.lon) * (lat - p.lat) - (x - p.lon) * (q.lat - p.lat) AS side
    FROM (SELECT DISTINCT lat, x FROM points) AS spots
    JOIN edges ON lat BETWEEN least(p.lat, q.lat) AND greatest(p.lat, q.lat)
),
inside AS (
    SELECT lat, x, code
    FROM sides
    GROUP BY ALL
    HAVING bool_or(side = 0 AND x BETWEEN least(p.lon, q.lon) AND greatest(p.lon, q.lon))
        OR count(*) FILTER (lat < q.lat AND side > 0) != count(*) FILTER (lat < p.lat AND side < 0)
)
SELECT provider_id, lat, lon, postal_code, area_code, postal_code[:5] = area_code AS code_matches
FROM points
LEFT JOIN (SELECT lat, x, min(code) AS area_code FROM inside GROUP BY ALL) AS areas USING (lat, x)
