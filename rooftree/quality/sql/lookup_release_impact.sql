WITH in_use AS (
    SELECT postcode,
        coalesce(string_agg(DISTINCT borough, '|' ORDER BY borough), '') AS old_boroughs
    FROM postcode_lookup
    GROUP BY postcode
),
released AS (
    SELECT postcode,
        coalesce(string_agg(DISTINCT borough, '|' ORDER BY borough), '') AS new_boroughs
    FROM ${publish_postcode_lookup}
    GROUP BY postcode
),
landed AS (
    SELECT outcode || ' ' || incode AS postcode, count(*) AS n FROM raw_listings GROUP BY ALL
)
SELECT postcode,
    CASE WHEN old_boroughs IS NULL THEN 'added'
        WHEN new_boroughs IS NULL THEN 'removed'
        ELSE 'moved'
    END AS change_type,
    old_boroughs, new_boroughs, coalesce(n, 0) AS n_rows
FROM in_use FULL JOIN released USING (postcode) LEFT JOIN landed USING (postcode)
WHERE postcode IS NOT NULL AND old_boroughs IS DISTINCT FROM new_boroughs
