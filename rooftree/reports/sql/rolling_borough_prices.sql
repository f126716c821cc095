WITH listings AS (
    SELECT borough, date_listed, id, min(price) AS price
    FROM ${staged_rows}
    WHERE borough IS NOT NULL AND date_listed IS NOT NULL
    GROUP BY ALL
)
SELECT days.borough, last_day AS date_listed,
    count(*) FILTER (listings.date_listed = last_day) AS n_listings,
    count(*) AS n_listings_28d, count(DISTINCT id) AS n_properties_28d, avg(price) AS avg_price_28d
FROM (SELECT DISTINCT borough, date_listed AS last_day FROM listings) AS days
JOIN listings ON listings.borough = days.borough
    AND listings.date_listed BETWEEN last_day - 27 AND last_day
GROUP BY days.borough, last_day
