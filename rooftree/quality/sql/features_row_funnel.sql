WITH fates AS (
    SELECT ingest_date, n_matches,
        CASE WHEN outcode IS NULL OR incode IS NULL THEN 'no postcode'
            WHEN n_matches IS NULL THEN 'unmatched'
            WHEN bedrooms IS NULL OR bedrooms >= 12 THEN 'bedrooms'
            WHEN property_type IS NULL OR property_type = 'Block of Apartments' THEN 'type'
            ELSE 'kept'
        END AS fate
    FROM raw_listings
    LEFT JOIN (SELECT postcode, count(*) AS n_matches FROM postcode_lookup GROUP BY postcode)
        ON postcode = outcode || ' ' || incode
)
SELECT ingest_date, count(*) AS n_rows,
    count(*) FILTER (fate = 'no postcode') AS n_no_postcode,
    count(*) FILTER (fate = 'unmatched') AS n_unmatched,
    count(*) FILTER (fate = 'bedrooms') AS n_bad_bedrooms,
    count(*) FILTER (fate = 'type') AS n_bad_type,
    count(*) FILTER (fate = 'kept') AS n_kept,
    sum(if(fate = 'kept', n_matches, 0))::BIGINT AS n_mart_rows
FROM fates
GROUP BY ingest_date
