WITH homes AS (
    SELECT borough, lower(trim(estate_agent, ' ')) AS agent, price,
        count(*) OVER (PARTITION BY borough) AS n_borough
    FROM ${latest_staged_rows}
    WHERE borough IS NOT NULL
)
SELECT borough,
    (row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, agent))::INTEGER AS rank_no,
    agent, count(*) AS n_properties, count(*) / n_borough AS share, avg(price) AS avg_price
FROM homes
WHERE agent <> ''
GROUP BY borough, n_borough, agent
QUALIFY rank_no <= 10
