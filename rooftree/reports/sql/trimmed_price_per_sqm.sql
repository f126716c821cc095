WITH RECURSIVE remaining AS (
    SELECT borough, ln(price / size_sqm) AS x, 0 AS pass_no
    FROM ${latest_staged_rows}
    WHERE borough IS NOT NULL AND price > 0 AND size_sqm > 0
    UNION ALL
    SELECT borough, x, pass_no + 1
    FROM (
        SELECT *, abs(x - avg(x) OVER own) > 3 * stddev_pop(x) OVER own + 1e-9 AS is_outlier
        FROM remaining
        WINDOW own AS (PARTITION BY borough)
    )
    QUALIFY bool_or(is_outlier) OVER (PARTITION BY borough) AND NOT is_outlier
),
passes AS (SELECT borough, pass_no, count(*) AS n, avg(x) AS mean FROM remaining GROUP BY ALL)
SELECT borough, max(n) AS n_properties, min(n) AS n_kept, max(pass_no) AS n_rounds,
    exp(arg_max(mean, pass_no)) AS typical_price_per_sqm
FROM passes
GROUP BY borough
