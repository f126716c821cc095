WITH latest AS (
    SELECT travel_zone, price, if(size_sqm > 0, price / size_sqm, NULL) AS per_sqm
    FROM ${ranked_staged_rows}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY recency, travel_zone) = 1
)
SELECT travel_zone, count(*) AS n_properties, count(per_sqm) AS n_sized,
    median(price::DOUBLE) AS median_price, median(per_sqm) AS median_price_per_sqm
FROM latest
GROUP BY travel_zone
