SELECT provider_id, coalesce(listings, 0) AS listing_rows, coalesce(ratings, 0) AS rating_rows,
    coalesce(locations, 0) AS location_rows, last_listed
FROM (SELECT provider_id, count(*) AS listings FROM {{current_providers}} GROUP BY ALL) AS listed
FULL JOIN (SELECT provider_id, count(*) AS ratings FROM rating_history GROUP BY ALL) AS rated USING (provider_id)
FULL JOIN (
    SELECT provider_id, count(*) AS locations
    FROM location_snapshots
    WHERE run_date = (SELECT max(run_date) FROM location_snapshots)
    GROUP BY ALL
) AS located USING (provider_id)
LEFT JOIN (SELECT provider_id, max(run_date) AS last_listed FROM provider_snapshots GROUP BY ALL) AS ever
    USING (provider_id)
WHERE provider_id IS NOT NULL AND (listings IS NULL OR ratings IS NULL OR locations IS NULL)
