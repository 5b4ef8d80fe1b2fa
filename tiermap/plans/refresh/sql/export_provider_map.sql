SELECT * REPLACE (
    nullif(provider_id, '') AS provider_id, nullif(display_name, '') AS display_name,
    nullif(category, '') AS category, nullif(website, '') AS website, nullif(phone, '') AS phone
)
FROM {{provider_map}}
