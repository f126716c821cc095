WITH daily AS (
    SELECT id, date_listed, price, borough
    FROM ${staged_rows}
    WHERE date_listed IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (PARTITION BY id, date_listed ORDER BY price, borough) = 1
),
steps AS (
    SELECT *, lag(price) OVER timeline AS old_price, lag(date_listed) OVER timeline AS old_date
    FROM daily
    WINDOW timeline AS (PARTITION BY id ORDER BY date_listed)
)
SELECT borough, date_trunc('month', date_listed)::DATE AS listing_month,
    count(*) FILTER (price < old_price) AS n_cuts,
    count(*) FILTER (price > old_price) AS n_rises,
    avg((old_price - price) / old_price) FILTER (price < old_price) AS avg_cut_share,
    avg(date_listed - old_date) FILTER (price < old_price) AS avg_days_to_cut
FROM steps
WHERE price <> old_price
GROUP BY borough, listing_month
