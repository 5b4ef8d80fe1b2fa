SELECT provider_id, display_name, category,
    coalesce(nullif(listed.website, ''), texts['website']) AS website,
    coalesce(nullif(listed.phone, ''), texts['phone']) AS phone,
    city,
    nullif(listed.phone, '') IS NULL AND texts['phone'] IS NOT NULL AS phone_filled,
    nullif(listed.website, '') IS NULL AND texts['website'] IS NOT NULL AS website_filled
FROM {{looked_up_providers}} AS listed
WHERE is_current
