SELECT provider_id, arg_max(days.tier, calendar_day) AS tier,
    max(calendar_day) FILTER (days.tier IS DISTINCT FROM earlier) AS since_day,
    count(*) FILTER (days.tier != earlier) AS change_count,
    count(*) FILTER (days.tier = 'Gold') AS gold_days,
    count(*) FILTER (days.tier = 'Silver') AS silver_days,
    count(*) FILTER (days.tier = 'Bronze') AS bronze_days
FROM (SELECT *, lag(tier) OVER (PARTITION BY provider_id ORDER BY calendar_day) AS earlier FROM {{tier_days}}) AS days
GROUP BY provider_id
