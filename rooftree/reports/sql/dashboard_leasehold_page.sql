WITH banded AS (
    SELECT price, price_per_bedroom,
        unnest(['lease_length_years', 'service_charge']) AS feature,
        unnest([lease_length_bands, service_charge_bands]) AS band
    FROM ${feature_rows}
    WHERE lower(tenure_type) = 'leasehold'
)
SELECT feature, band, count(*) AS n_listings, avg(price) AS avg_price,
    avg(price_per_bedroom) AS avg_price_per_bedroom
FROM banded
GROUP BY feature, band
