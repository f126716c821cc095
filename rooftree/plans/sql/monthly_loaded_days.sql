-- Each listing date of the price-to-features mart after one load per calendar month.
WITH loaded AS (
    SELECT *, last_day(ingest_date) AS month_end FROM ${feature_rows}
    QUALIFY month_end = min(month_end) OVER (PARTITION BY id, date_listed)
)
SELECT date_listed, count(*) AS n_rows, count(DISTINCT id) AS n_ids, sum(price)::BIGINT AS price_sum
FROM loaded
GROUP BY date_listed
