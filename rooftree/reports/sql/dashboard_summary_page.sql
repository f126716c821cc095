SELECT
    CASE grouping(borough, property_type) WHEN 0 THEN 'type' WHEN 1 THEN 'borough' ELSE 'all' END
        AS level,
    borough, property_type, count(*) AS n_listings, count(DISTINCT id) AS n_properties,
    avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
    avg(price_per_bedroom) AS avg_price_per_bedroom
FROM ${feature_rows}
GROUP BY ROLLUP (borough, property_type)
