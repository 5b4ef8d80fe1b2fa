SELECT center_id, provider_id, display_name, category, tier, miles AS distance_mi,
    row_number() OVER (PARTITION BY provider_id ORDER BY miles, center_id) = 1 AS is_primary
FROM (
    SELECT center_id, radius_mi, provider_id, display_name, category, tier,
        2 * 6371008.8 / 1609.344 * asin(sqrt(least(1,
            sin(radians(a.lat - b.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon % 360 - b.lon) / 2) ^ 2
        ))) AS miles
    FROM {{deduplicated_map}} AS a
    JOIN market_centers AS b ON abs(a.lat - b.lat) <= radius_mi / 60
)
WHERE miles <= radius_mi
