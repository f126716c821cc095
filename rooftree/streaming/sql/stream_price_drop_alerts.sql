WITH daily AS (
    SELECT id, ingest_date, min(price) AS price FROM raw_listings WHERE price > 0 GROUP BY ALL
),
compared AS (
    SELECT *, min(price) OVER (
        PARTITION BY id ORDER BY ingest_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_low
    FROM daily
)
SELECT *, (row_number() OVER (PARTITION BY id ORDER BY ingest_date))::INTEGER AS alert_no
FROM compared
WHERE 100 * price::HUGEINT <= 95 * previous_low::HUGEINT
