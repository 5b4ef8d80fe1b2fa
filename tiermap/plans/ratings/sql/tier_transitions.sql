SELECT date_trunc('month', fetched_at)::DATE AS month_start, from_tier, tier AS to_tier,
    count(*) AS pair_count, count(DISTINCT provider_id) AS provider_count,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_tier) AS share
FROM (SELECT *, lag(tier) OVER (PARTITION BY provider_id ORDER BY fetched_at) AS from_tier FROM {{daily_ratings}})
WHERE from_tier IS NOT NULL
GROUP BY month_start, from_tier, to_tier
