WITH daily AS (
    SELECT id, date_listed, ingest_date, min(price) AS price FROM ${feature_rows} GROUP BY ALL
)
SELECT id, date_listed,
    min(ingest_date) AS stored_on, arg_min(price, ingest_date) AS stored_price,
    max(ingest_date) AS corrected_on, arg_max(price, ingest_date) AS corrected_price
FROM daily
GROUP BY id, date_listed
HAVING stored_price <> corrected_price
