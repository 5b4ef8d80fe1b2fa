WITH per_run AS (
    SELECT places_id, run_date, count(DISTINCT provider_id) AS providers
    FROM rating_history GROUP BY ALL HAVING providers > 1
),
overall AS (SELECT places_id, count(DISTINCT provider_id) AS provider_count FROM rating_history GROUP BY ALL)
SELECT places_id, count(*) AS shared_runs, max(providers) AS peak_providers,
    first(run_date ORDER BY providers DESC, run_date) AS peak_run_date, provider_count
FROM per_run JOIN overall USING (places_id)
GROUP BY places_id, provider_count
