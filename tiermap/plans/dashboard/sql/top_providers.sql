SELECT category,
    (row_number() OVER (
        PARTITION BY category
        ORDER BY list_position(['Gold', 'Silver', 'Bronze'], tier),
            rating DESC, reviews_count DESC NULLS LAST, provider_id
    ))::INT AS rank_no,
    provider_id, display_name, tier, rating, reviews_count
FROM {{categorized_points}}
WHERE within_35_miles AND rating BETWEEN 1 AND 5
QUALIFY rank_no <= 10
