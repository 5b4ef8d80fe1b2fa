SELECT DISTINCT provider_id, tier,
    CASE WHEN rating IS NOT NULL THEN greatest(3.8 - rating, 0) END AS stars_needed,
    CASE WHEN reviews_count IS NOT NULL THEN 30 - least(greatest(reviews_count, 0), 30) END AS reviews_needed,
    CASE
        WHEN rating IS NULL THEN 'unrated'
        WHEN rating < 3.8 AND reviews_count < 30 THEN 'rating_and_reviews'
        WHEN rating < 3.8 THEN 'rating'
        WHEN reviews_count < 30 THEN 'reviews'
        ELSE 'unknown_reviews'
    END AS reason
FROM {{tiered_directory}}
WHERE provider_id IS NOT NULL AND tier != 'Gold'
