SELECT run_date, provider_id,
    CASE WHEN earlier IS NULL THEN 'added' WHEN entry IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    CASE WHEN change_type = 'changed' THEN array_to_string(
        list_filter(
            ['display_name', 'category', 'website', 'phone', 'city'],
            lambda name, i: entry[i] IS DISTINCT FROM earlier[i]
        ),
        ','
    ) END AS changed_columns
FROM {{entry_grid}}
WHERE entry IS DISTINCT FROM earlier AND run_date > (SELECT min(run_date) FROM provider_snapshots)
