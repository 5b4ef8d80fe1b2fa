SELECT * EXCLUDE (rn) FROM {{rank_by_recency}} WHERE rn = 1
