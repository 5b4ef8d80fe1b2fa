WITH ids AS (
    SELECT 'providers_latest_v' AS seen_in, provider_id FROM {{current_providers}}
    UNION ALL SELECT 'ratings_latest_v', provider_id FROM {{latest_ratings}}
    UNION ALL SELECT 'locations_v', provider_id FROM {{load_locations}}
    UNION ALL SELECT 'provider_geo_v', provider_id FROM {{provider_geo}}
    UNION ALL SELECT 'provider_directory_tiered_v', provider_id FROM {{tiered_directory}}
    UNION ALL SELECT 'provider_map_v', provider_id FROM {{provider_map}}
)
SELECT view_name, layer, count(seen_in) AS row_count, count(DISTINCT nullif(provider_id, '')) AS provider_count
FROM (
    VALUES ('providers_latest_v', 'silver'), ('ratings_latest_v', 'silver'), ('locations_v', 'silver'),
        ('provider_geo_v', 'silver'), ('provider_directory_tiered_v', 'gold'), ('provider_map_v', 'gold')
) AS views (view_name, layer)
LEFT JOIN ids ON seen_in = view_name
GROUP BY ALL
