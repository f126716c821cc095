SELECT column_name, bad_value, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
    min(ingest_date) AS first_seen
FROM raw_listings
UNPIVOT INCLUDE NULLS (bad_value FOR column_name IN (listing_type, property_type, tenure_type))
WHERE list_contains(
    CASE column_name
        WHEN 'listing_type' THEN ['added', 'reduced']
        WHEN 'tenure_type' THEN ['leasehold', 'freehold', 'share of freehold', 'commonhold']
        ELSE ['bungalow', 'detached', 'flat', 'park home', 'semi detached', 'terraced']
    END,
    regexp_replace(lower(bad_value), '[-_]', ' ', 'g')
) IS NOT TRUE
GROUP BY column_name, bad_value
