SELECT *, (sum(provider_count) OVER (PARTITION BY tier ORDER BY outer_mi))::BIGINT AS cumulative_count,
    cumulative_count / sum(provider_count) OVER (PARTITION BY tier) AS cumulative_share
FROM (
    SELECT tier, greatest(5, 5 * ceil(distance_mi / 5))::INT AS outer_mi, count(*) AS provider_count
    FROM {{deduplicated_map}}
    WHERE distance_mi IS NOT NULL
    GROUP BY ALL
)
