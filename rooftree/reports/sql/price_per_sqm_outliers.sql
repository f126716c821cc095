WITH homes AS (
    SELECT id, borough, price / size_sqm AS price_per_sqm
    FROM ${latest_staged_rows}
    WHERE size_sqm > 0
),
quartiles AS (
    SELECT borough, quantile_cont(price_per_sqm, 0.25) AS q1,
        quantile_cont(price_per_sqm, 0.75) AS q3
    FROM homes
    GROUP BY borough
    HAVING count(*) >= 20
)
SELECT id, borough, price_per_sqm, q1, q3, if(price_per_sqm < q1, 'low', 'high') AS side
FROM homes JOIN quartiles USING (borough)
WHERE price_per_sqm NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
