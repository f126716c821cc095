WITH calendar AS (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE
        AS ingest_date
    FROM raw_listings
),
sightings AS (SELECT *, min(ingest_date) OVER (PARTITION BY id) AS first_seen FROM raw_listings)
SELECT ingest_date, count(id) AS n_rows,
    count(DISTINCT id) FILTER (first_seen = ingest_date) AS n_new_ids,
    (sum(n_new_ids) OVER (ORDER BY ingest_date))::BIGINT AS n_ids_so_far,
    count(DISTINCT id) FILTER (listing_type = 'Added') AS n_added,
    count(DISTINCT id) FILTER (listing_type = 'Reduced') AS n_reduced
FROM calendar LEFT JOIN sightings USING (ingest_date)
GROUP BY ingest_date
