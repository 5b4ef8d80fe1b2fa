SELECT *, count(*) OVER (PARTITION BY provider_id) AS map_rows
FROM {{provider_map}}
WHERE provider_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY display_name, category, website, phone, lat, lon) = 1
