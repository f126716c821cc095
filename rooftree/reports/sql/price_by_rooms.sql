SELECT tenure_type, bedrooms, bathrooms, count(*) AS n_listings, avg(price) AS avg_price,
    median(price::DOUBLE) AS median_price, avg(price_per_bedroom) AS avg_price_per_bedroom
FROM ${feature_rows}
GROUP BY tenure_type, bedrooms, bathrooms
