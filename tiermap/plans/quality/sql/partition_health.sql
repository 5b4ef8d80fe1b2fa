SELECT source, run_date, count(*) AS row_count, count(DISTINCT provider_id) AS provider_count,
    count(*) FILTER (provider_id IS NULL) AS null_id_rows,
    count(*) - count(DISTINCT (provider_id, rating, reviews_count, rating_source, places_id, fetched_at))
        AS repeated_rows,
    count(*) FILTER (rating IS NULL OR isnan(rating)) AS unrated_rows,
    count(*) FILTER ((NOT isnan(rating) AND (rating < 0 OR rating > 5)) OR reviews_count < 0) AS out_of_range_rows,
    count(*) FILTER (fetched_at < run_date::DATE) AS late_rows,
    max(run_date::DATE - fetched_at)::INT AS max_delay_days,
    count(*) / lag(count(*)) OVER (PARTITION BY source ORDER BY run_date) AS volume_ratio
FROM rating_history
GROUP BY source, run_date
