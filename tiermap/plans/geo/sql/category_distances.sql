-- The distance from each provider to every other of its category.
SELECT a.provider_id, a.tier, a.rating, b.provider_id AS other_id, b.tier AS other_tier, b.rating AS other_rating,
    2 * 6371008.8 / 1609.344 * asin(sqrt(least(1,
        sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon % 360 - b.lon % 360) / 2) ^ 2
    ))) AS miles
FROM {{categorized_points}} AS a
JOIN {{categorized_points}} AS b ON a.category = b.category AND a.provider_id != b.provider_id
