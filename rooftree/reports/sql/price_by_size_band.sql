SELECT borough, size_sqm_bands, count(*) AS n_listings, avg(price) AS avg_price,
    avg(price_per_bedroom) AS avg_price_per_bedroom,
    avg(price) / nullif(any_value(borough_price), 0) AS ratio_to_borough
FROM (SELECT *, avg(price) OVER (PARTITION BY borough) AS borough_price FROM ${feature_rows})
GROUP BY borough, size_sqm_bands
