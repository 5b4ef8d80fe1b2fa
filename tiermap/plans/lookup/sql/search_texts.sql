-- The rows of all snapshots with their search text.
SELECT *,
    regexp_replace(
        coalesce(display_name, '') || ' ' || coalesce(nullif(city, ''), 'Minnesota') || ' MN',
        '^[\p{Z}\t-\r\x{85}]+', ''
    ) AS text_query
FROM provider_snapshots
