SELECT listed.* EXCLUDE (city, run_date), latest.rating, latest.reviews_count, coalesce(latest.tier, 'Bronze') AS tier
FROM {{current_providers}} AS listed
LEFT JOIN {{ranked_history}} AS latest ON latest.provider_id = listed.provider_id AND latest.rn = 1
