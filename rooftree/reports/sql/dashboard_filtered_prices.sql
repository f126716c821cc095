SELECT borough, date_listed, count(*) AS n_listings, avg(price) AS avg_price,
    avg(price_per_bedroom) AS avg_price_per_bedroom
FROM ${feature_rows}
WHERE date_listed BETWEEN DATE '2024-02-01' AND DATE '2024-04-30'
    AND borough IN ('Avermoor', 'Corvenham', 'Orlwick, Old Town', 'Wyndréy')
GROUP BY borough, date_listed
