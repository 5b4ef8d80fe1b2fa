WITH history AS {{ranked_history}},
standings AS (
    SELECT provider_id, run_date AS landed, min(min(rn)) OVER (PARTITION BY provider_id ORDER BY run_date) AS rn
    FROM history
    GROUP BY provider_id, run_date
)
SELECT provider_id, landed AS run_date, lag(tier) OVER (PARTITION BY provider_id ORDER BY landed) AS from_tier,
    tier AS to_tier, rating, reviews_count
FROM standings JOIN history USING (provider_id, rn)
QUALIFY from_tier != to_tier
