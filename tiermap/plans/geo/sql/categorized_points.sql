-- The located providers that have a category, with it trimmed and in lower case.
SELECT * REPLACE (lower(trim(category, ' ')) AS category)
FROM {{deduplicated_map}}
WHERE lat IS NOT NULL AND trim(category, ' ') != ''
