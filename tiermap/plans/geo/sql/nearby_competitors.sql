SELECT provider_id, category, count(other_id) AS rival_count,
    count(*) FILTER (other_tier = 'Gold') AS gold_rival_count,
    count(*) FILTER (other_rating > rivals.rating) AS better_rated_count
FROM {{categorized_points}} AS providers
LEFT JOIN (FROM {{category_distances}} WHERE miles <= 0.5) AS rivals USING (provider_id)
GROUP BY ALL
