WITH charted AS (
    SELECT 'summary' AS page, property_type AS item, price, date_listed, borough
    FROM ${feature_rows}
    UNION ALL
    SELECT 'leasehold', lease_length_bands, price, date_listed, borough
    FROM ${feature_rows}
    WHERE lower(tenure_type) = 'leasehold'
    UNION ALL
    SELECT 'stations', nearest_station, price, date_listed, borough
    FROM ${stations_mart}
)
SELECT page, item, count(*) AS n_rows, avg(price) AS avg_price
FROM charted
WHERE date_listed BETWEEN DATE '2024-02-01' AND DATE '2024-04-30'
    AND borough IN ('Avermoor', 'Corvenham', 'Wyndréy')
GROUP BY page, item
