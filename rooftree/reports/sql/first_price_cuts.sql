-- Each property's first day, and the first later day with a price below that day's lowest.
WITH openings AS (
    SELECT id, ingest_date AS first_seen, price AS first_price
    FROM raw_listings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_date, price) = 1
)
SELECT id, first_seen, min(ingest_date) FILTER (price < first_price) AS cut_on
FROM openings JOIN raw_listings USING (id)
GROUP BY id, first_seen
