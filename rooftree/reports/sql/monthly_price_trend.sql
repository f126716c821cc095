WITH prices AS (
    SELECT borough, date_trunc('month', date_listed)::DATE AS listing_month, id, min(price) AS price
    FROM ${staged_rows}
    WHERE borough IS NOT NULL AND date_listed IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT borough, listing_month, count(*) AS n_properties, median(price::DOUBLE) AS median_price
    FROM prices
    GROUP BY borough, listing_month
)
SELECT later.*, later.median_price / nullif(earlier.median_price, 0) AS ratio_to_previous
FROM months AS later
LEFT JOIN months AS earlier ON earlier.borough = later.borough
    AND earlier.listing_month = later.listing_month - INTERVAL 1 MONTH
