SELECT id, price, count(*) OVER earlier AS n_comparables,
    if(n_comparables >= 5, avg(price) OVER earlier, NULL) AS avg_comparable_price,
    price / avg_comparable_price AS price_ratio
FROM ${latest_landed_rows}
WHERE price > 0 AND date_listed IS NOT NULL AND outcode IS NOT NULL AND bedrooms IS NOT NULL
WINDOW earlier AS (
    PARTITION BY outcode, bedrooms ORDER BY date_listed
    RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
