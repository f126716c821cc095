WITH landed AS (
    SELECT outcode || ' ' || incode AS postcode, count(*) AS n_rows, count(DISTINCT id) AS n_ids
    FROM raw_listings
    GROUP BY ALL
),
known AS (SELECT postcode, count(*) AS n_known FROM postcode_lookup GROUP BY postcode),
spellings AS (
    SELECT *, count(n_known) OVER (
        PARTITION BY
            translate(postcode, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    ) AS n_similar
    FROM landed FULL JOIN known USING (postcode)
)
SELECT postcode,
    CASE WHEN postcode IS NULL THEN 'missing'
        WHEN n_known > 1 THEN 'repeated'
        WHEN n_similar > 0 THEN 'misspelt'
        ELSE 'unknown'
    END AS problem,
    coalesce(n_known, 0) AS n_lookup_rows, n_rows, n_ids
FROM spellings
WHERE n_rows IS NOT NULL AND n_known IS DISTINCT FROM 1
