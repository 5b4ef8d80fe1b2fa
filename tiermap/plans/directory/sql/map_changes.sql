WITH states AS (
    SELECT as_of, provider_id, list_position(['Gold', 'Silver', 'Bronze'], tier) AS level,
        count(lat) > 0 AS is_located, bool_or(within_35_miles) AS is_nearby
    FROM {{provider_map_as_of}}
    GROUP BY ALL
),
steps AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS last_date FROM provider_snapshots GROUP BY run_date
)
SELECT later.as_of, count(*) AS provider_count,
    count(*) FILTER (later.level < earlier.level) AS promoted,
    count(*) FILTER (later.level > earlier.level) AS demoted,
    count(*) FILTER (later.is_located AND NOT earlier.is_located) AS newly_located,
    count(*) FILTER (earlier.is_located AND NOT later.is_located) AS lost_location,
    count(*) FILTER (later.is_nearby AND NOT earlier.is_nearby) AS entered_radius,
    count(*) FILTER (earlier.is_nearby AND NOT later.is_nearby) AS left_radius
FROM steps
JOIN states AS later ON later.as_of = run_date
JOIN states AS earlier ON earlier.as_of = last_date AND earlier.provider_id = later.provider_id
GROUP BY later.as_of
