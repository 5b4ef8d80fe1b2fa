-- The names that get a predicted category, with the category that their listings give.
SELECT display_name, first(category ORDER BY listings DESC, category) FILTER (category != '') AS given_category
FROM (
    SELECT display_name, lower(trim(category, ' ')) AS category, count(*) AS listings
    FROM {{current_providers}}
    WHERE trim(display_name, ' ') != ''
    GROUP BY ALL
)
GROUP BY ALL
