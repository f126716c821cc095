WITH leaseholds AS (
    SELECT *, if(price > 0, (ground_rent + service_charge) / price, NULL) AS cost_share
    FROM ${latest_staged_rows}
    WHERE lower(tenure_type) = 'leasehold'
)
SELECT borough, count(*) AS n_properties, avg(ground_rent) AS avg_ground_rent,
    avg(service_charge) AS avg_service_charge, count(cost_share) AS n_costed,
    median(cost_share) AS median_cost_share
FROM leaseholds
GROUP BY borough
