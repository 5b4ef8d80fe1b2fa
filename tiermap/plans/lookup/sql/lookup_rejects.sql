SELECT provider_id, display_name, coalesce(outcome, 'error') AS reason, coalesce(detail, 'no response') AS detail
FROM {{looked_up_providers}}
WHERE is_current AND outcome IS DISTINCT FROM 'matched'
