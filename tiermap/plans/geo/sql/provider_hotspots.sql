WITH RECURSIVE points AS (SELECT provider_id, lat, lon FROM {{deduplicated_map}} WHERE lat IS NOT NULL),
neighbours AS (
    SELECT a.provider_id, b.provider_id AS other_id
    FROM points AS a
    JOIN points AS b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
    WHERE 2 * 6371008.8 / 1609.344 * asin(sqrt(least(1,
        sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon % 360 - b.lon % 360) / 2) ^ 2
    ))) <= 0.1
),
cores AS (SELECT provider_id FROM neighbours GROUP BY ALL HAVING count(*) >= 5),
links AS (FROM neighbours WHERE provider_id IN (FROM cores) AND other_id IN (FROM cores)),
reached (provider_id, origin) AS (
    SELECT provider_id, provider_id FROM links GROUP BY provider_id HAVING min(other_id) = provider_id
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (provider_id)
),
members AS (
    SELECT neighbours.provider_id, min(origin) AS hotspot_id
    FROM neighbours JOIN reached ON reached.provider_id = neighbours.other_id
    GROUP BY ALL
)
SELECT provider_id,
    if(provider_id IN (FROM cores), 'core', if(hotspot_id IS NULL, 'noise', 'border')) AS point_kind,
    hotspot_id, nullif(count(hotspot_id) OVER (PARTITION BY hotspot_id), 0) AS hotspot_size
FROM points LEFT JOIN members USING (provider_id)
