WITH matches AS (
    SELECT *, count(*) OVER (PARTITION BY provider_id, places_id) / count(*) OVER (PARTITION BY provider_id) AS share
    FROM {{tiered_history}}
    WHERE source = 'google_places' AND provider_id IS NOT NULL AND places_id != ''
),
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY provider_id
            ORDER BY fetched_at DESC NULLS LAST, rating_source NULLS FIRST,
                rating DESC NULLS LAST, reviews_count DESC NULLS LAST, share DESC, places_id
        ) AS rn
    FROM matches
),
usual AS (
    SELECT DISTINCT ON (provider_id) * FROM ranked WHERE share > 0.5 ORDER BY provider_id, rn
)
SELECT provider_id, latest.places_id, latest.tier,
    usual.places_id AS usual_places_id, usual.tier AS usual_tier, usual.share AS usual_share
FROM ranked AS latest JOIN usual USING (provider_id)
WHERE latest.rn = 1 AND usual.rn > 1
