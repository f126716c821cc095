WITH homes AS (
    SELECT borough, lease_length_years AS lease, price / size_sqm AS per_sqm
    FROM ${latest_staged_rows}
    WHERE price > 0 AND size_sqm > 0 AND lease_length_years > 0
),
benchmarks AS (
    SELECT borough, median(per_sqm) AS benchmark FROM homes WHERE lease >= 120 GROUP BY borough
)
SELECT (floor(lease / 20) * 20)::INTEGER AS lease_from, count(*) AS n_properties,
    median(per_sqm / benchmark) AS median_ratio
FROM homes JOIN benchmarks USING (borough)
WHERE lease < 120
GROUP BY lease_from
