WITH rated AS (
    SELECT DISTINCT lower(trim(category, ' ')) AS category, provider_id, tier, rating, reviews_count,
        round_even(rating * 1000, 0) AS steps, greatest(coalesce(reviews_count, 0), 0)::DOUBLE AS reviews
    FROM {{tiered_directory}}
    WHERE provider_id IS NOT NULL AND trim(category, ' ') != '' AND rating BETWEEN 1 AND 5
),
scored AS (
    SELECT * EXCLUDE (steps, reviews),
        round_even((reviews * steps + 30 * avg(steps) OVER (PARTITION BY category)) / (reviews + 30), 0) / 1000 AS score
    FROM rated
)
SELECT *,
    rank() OVER (PARTITION BY category ORDER BY score DESC) AS rank_no,
    100 * (rank() OVER (PARTITION BY category ORDER BY score) - 1) / count(*) OVER (PARTITION BY category) AS percentile
FROM scored
