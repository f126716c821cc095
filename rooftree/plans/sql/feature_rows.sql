-- The rows of the price-to-features mart, with the day on which each landed.
WITH homes AS (
    SELECT *,
        CAST(floor(lease_length_years / 20) AS HUGEINT) * 20 AS lease_from,
        CAST(floor(size_sqm / 20) AS HUGEINT) * 20 AS size_from,
        CAST(floor(service_charge / 1000) AS HUGEINT) * 1000 AS charge_from
    FROM ${staged_rows}
    WHERE bedrooms < 12 AND property_type <> 'Block of Apartments'
)
SELECT id, borough, date_listed, price, price_per_bedroom, tenure_type, property_type,
    estate_agent, bedrooms, bathrooms, lease_length_years, size_sqm, service_charge,
    CASE sign(lease_from - 240)
        WHEN -1 THEN format('{} - {}', lease_from + 1, lease_from + 20)
        WHEN 1 THEN '240+'
    END AS lease_length_bands,
    if(size_from <= 300, format('{} - {}', size_from + 1, size_from + 20), NULL) AS size_sqm_bands,
    CASE sign(charge_from - 12000)
        WHEN -1 THEN
            if(service_charge = 0, '0', format('{} - {}', charge_from + 1, charge_from + 1000))
        WHEN 1 THEN '12000+'
    END AS service_charge_bands,
    ingest_date
FROM homes
