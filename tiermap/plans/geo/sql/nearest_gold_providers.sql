SELECT provider_id, (row_number() OVER (PARTITION BY provider_id ORDER BY round(miles, 6), other_id))::INT AS rank_no,
    other_id AS gold_provider_id, round(miles, 6) AS distance_mi
FROM {{category_distances}}
WHERE tier != 'Gold' AND other_tier = 'Gold' AND round(miles, 6) <= 35
QUALIFY rank_no <= 3
