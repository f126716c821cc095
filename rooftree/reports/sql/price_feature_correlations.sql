WITH cells AS (
    FROM ${latest_landed_rows} UNPIVOT INCLUDE NULLS (
        amount FOR feature IN (
            size_sqm, bedrooms, bathrooms, lease_length_years, ground_rent, service_charge,
            distance_from_nearest_station_miles
        )
    )
),
pairs AS (
    SELECT feature, amount, price,
        rank() OVER (PARTITION BY feature ORDER BY amount)
            + (count(*) OVER (PARTITION BY feature, amount) - 1) / 2 AS amount_rank,
        rank() OVER (PARTITION BY feature ORDER BY price)
            + (count(*) OVER (PARTITION BY feature, price) - 1) / 2 AS price_rank
    FROM cells
    WHERE price > 0 AND amount IS NOT NULL
)
SELECT feature, count(amount) AS n_pairs,
    nullif(corr(amount, ln(price)), 'NaN'::DOUBLE) AS pearson,
    nullif(corr(amount_rank, price_rank), 'NaN'::DOUBLE) AS spearman
FROM (
    SELECT unnest([
        'size_sqm', 'bedrooms', 'bathrooms', 'lease_length_years', 'ground_rent', 'service_charge',
        'distance_from_nearest_station_miles'
    ]) AS feature
)
LEFT JOIN pairs USING (feature)
GROUP BY feature
