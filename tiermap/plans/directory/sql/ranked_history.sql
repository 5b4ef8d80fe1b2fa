-- Every rating with its tier and its position among the provider's ratings, latest first.
SELECT *,
    row_number() OVER (
        PARTITION BY provider_id
        ORDER BY fetched_at DESC NULLS LAST, rating_source NULLS FIRST,
            rating DESC NULLS LAST, reviews_count DESC NULLS LAST, run_date
    ) AS rn
FROM {{tiered_history}}
