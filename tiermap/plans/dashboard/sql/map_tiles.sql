SELECT zoom::INT AS zoom,
    ((floor(2 ^ zoom * (lon + 180) / 360) % 2 ^ zoom + 2 ^ zoom) % 2 ^ zoom)::INT AS tile_x,
    floor(2 ^ zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y,
    count(*) AS provider_count,
    count(*) FILTER (tier = 'Gold') AS gold_count,
    count(*) FILTER (tier = 'Silver') AS silver_count,
    count(*) FILTER (tier = 'Bronze') AS bronze_count
FROM (SELECT *, unnest(range(4, 15)) AS zoom FROM {{deduplicated_map}} WHERE abs(lat) <= 85.05)
GROUP BY ALL
