WITH stock AS (
    SELECT month_end, borough, price
    FROM (SELECT DISTINCT last_day(ingest_date) AS month_end FROM raw_listings)
    JOIN ${staged_rows} ON ingest_date <= month_end
    QUALIFY max(ingest_date) OVER (PARTITION BY month_end, id) >= month_end - 59
        AND row_number() OVER (
            PARTITION BY month_end, id
            ORDER BY date_listed DESC NULLS LAST, ingest_date DESC, price, borough
        ) = 1
)
SELECT month_end, borough, count(*) AS n_properties, avg(price) AS avg_price
FROM stock
GROUP BY month_end, borough
