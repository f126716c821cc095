WITH daily AS (
    SELECT id, date_listed, price
    FROM ${dated_listings}
    WHERE date_listed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, date_listed ORDER BY ingest_date DESC, price) = 1
),
changes AS (
    SELECT * FROM daily
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY id ORDER BY date_listed)
)
SELECT id, (row_number() OVER timeline)::INTEGER AS version_no, date_listed AS valid_from,
    lead(date_listed) OVER timeline AS valid_to, price, lag(price) OVER timeline AS previous_price
FROM changes
WINDOW timeline AS (PARTITION BY id ORDER BY date_listed)
