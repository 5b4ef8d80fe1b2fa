SELECT *, count(*) OVER (PARTITION BY category, tier) AS stratum_size, stratum_size / least(stratum_size, 20) AS weight
FROM (
    SELECT DISTINCT coalesce(lower(trim(category, ' ')), '') AS category, tier, provider_id
    FROM {{tiered_directory}}
    WHERE provider_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY category, tier ORDER BY sha256('audit:' || provider_id)) <= 20
