WITH seen AS (
    SELECT id, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen
    FROM raw_listings
    GROUP BY id
)
SELECT id, date_listed, listing_type, price, outcode, incode, estate_agent, first_seen, last_seen
FROM ${latest_landed_rows} JOIN seen USING (id)
