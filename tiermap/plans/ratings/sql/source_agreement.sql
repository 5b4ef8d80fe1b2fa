WITH readings AS (
    SELECT * FROM {{tiered_history}}
    WHERE rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY provider_id, source, fetched_at ORDER BY rating DESC, reviews_count DESC NULLS LAST
    ) = 1
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS pair_count,
    avg(a.rating) AS mean_a, avg(b.rating) AS mean_b, avg(abs(a.rating - b.rating)) AS mean_abs_gap,
    if(count(DISTINCT a.rating) > 1 AND count(DISTINCT b.rating) > 1, corr(a.rating, b.rating), NULL) AS correlation,
    count(*) FILTER (a.tier != b.tier) AS tier_conflicts
FROM readings AS a
JOIN readings AS b ON a.provider_id = b.provider_id AND a.fetched_at = b.fetched_at AND a.source < b.source
GROUP BY a.source, b.source
