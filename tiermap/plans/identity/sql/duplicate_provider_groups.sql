WITH RECURSIVE holdings AS (
    SELECT DISTINCT provider_id, unnest([phone_e164, site_host]) AS contact
    FROM {{normalize_contacts}}
    WHERE provider_id IS NOT NULL
),
telling AS (FROM holdings QUALIFY count(*) OVER (PARTITION BY contact) <= 25),
links AS (SELECT a.provider_id, b.provider_id AS other_id FROM telling AS a JOIN telling AS b USING (contact)),
reached (provider_id, origin) AS (
    SELECT provider_id, provider_id FROM holdings
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (provider_id) WHERE origin < other_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT provider_id, min(origin) AS group_id FROM reached GROUP BY ALL)
