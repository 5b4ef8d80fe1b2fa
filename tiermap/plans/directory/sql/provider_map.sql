SELECT *, coalesce(distance_mi <= 35, false) AS within_35_miles
FROM {{tiered_directory}} AS listed
LEFT JOIN {{provider_geo}} AS geo USING (provider_id)
