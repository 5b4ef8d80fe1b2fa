SELECT grouping(category, tier, within_35_miles)::INT AS rolled_up, category, tier, within_35_miles,
    count(*) AS row_count, count(DISTINCT provider_id) AS provider_count,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating, median(distance_mi) AS median_distance_mi
FROM {{provider_map}}
GROUP BY CUBE (category, tier, within_35_miles)
HAVING count(*) > 0
