WITH providers AS {{categorized_points}},
distances AS (
    SELECT postal_code, category, tier,
        2 * 6371008.8 / 1609.344 * asin(sqrt(least(1,
            sin(radians(a.lat - b.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon % 360 - b.lon) / 2) ^ 2
        ))) AS miles
    FROM providers AS a JOIN postal_areas AS b ON a.lat BETWEEN b.lat - 0.6 AND b.lat + 0.6
)
SELECT postal_code, category, count(*) FILTER (miles <= 10) AS provider_count,
    count(*) FILTER (miles <= 10 AND tier = 'Gold') AS gold_count,
    min(miles) FILTER (miles <= 35 AND tier = 'Gold') AS nearest_gold_mi,
    if(population > 0, 10000 * provider_count / population, NULL) AS per_10k_people
FROM (SELECT *, unnest((SELECT list(DISTINCT category) FROM providers)) AS category FROM postal_areas) AS grid
LEFT JOIN distances USING (postal_code, category)
GROUP BY postal_code, category, population
