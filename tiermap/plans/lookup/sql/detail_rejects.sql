SELECT provider_id, places_id, coalesce(problem, 'no response') AS detail
FROM {{looked_up_providers}}
WHERE is_current AND places_id IS NOT NULL AND details IS NULL
