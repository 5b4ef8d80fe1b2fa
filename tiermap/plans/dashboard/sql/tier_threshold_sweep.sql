WITH scenarios AS (
    SELECT *, unnest([10, 30, 50, 100]) AS min_reviews
    FROM (SELECT unnest([3.6, 3.8, 4.0, 4.2, 4.5])::DOUBLE AS gold_rating)
),
retiered AS (
    SELECT gold_rating, min_reviews, tier,
        CASE
            WHEN rating >= gold_rating AND reviews_count >= min_reviews THEN 'Gold'
            WHEN rating >= 3.0 AND (rating < gold_rating OR reviews_count < min_reviews) THEN 'Silver'
            WHEN tier IS NOT NULL THEN 'Bronze'
        END AS new_tier
    FROM scenarios LEFT JOIN {{tiered_directory}} AS listed ON true
)
SELECT gold_rating, min_reviews,
    count(*) FILTER (new_tier = 'Gold') AS gold_rows,
    count(*) FILTER (new_tier = 'Silver') AS silver_rows,
    count(*) FILTER (new_tier = 'Bronze') AS bronze_rows,
    count(*) FILTER (new_tier != tier) AS moved_rows
FROM retiered
GROUP BY ALL
