SELECT borough, date_trunc('week', date_listed)::DATE AS week_start,
    count(*) FILTER (NOT is_late) AS n_listings,
    count(*) FILTER (is_late) AS n_late,
    avg(price) FILTER (NOT is_late) AS avg_price,
    min(price) FILTER (NOT is_late) AS min_price,
    max(price) FILTER (NOT is_late) AS max_price
FROM (SELECT *, ingest_date - date_listed > 14 AS is_late FROM ${staged_rows})
WHERE borough IS NOT NULL AND date_listed IS NOT NULL
GROUP BY borough, week_start
