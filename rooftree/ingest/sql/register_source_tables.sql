SELECT 'raw_listings' AS table_name, ingest_date, count(*) AS n_rows, count(DISTINCT id) AS n_keys
FROM raw_listings
GROUP BY ingest_date
UNION ALL
SELECT 'postcode_lookup', NULL, count(*), count(DISTINCT nullif(postcode, '')) FROM postcode_lookup
