-- Every rating with the tier that it would earn.
SELECT *,
    CASE
        WHEN rating >= 3.8 AND reviews_count >= 30 THEN 'Gold'
        WHEN rating >= 3.0 AND (rating < 3.8 OR reviews_count < 30) THEN 'Silver'
        ELSE 'Bronze'
    END AS tier
FROM {{clean_history}}
