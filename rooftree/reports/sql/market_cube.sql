SELECT grouping(borough, tenure_type, listing_month)::INTEGER AS rolled_up,
    borough, tenure_type, listing_month, count(*) AS n_properties,
    count(DISTINCT estate_agent) AS n_agents,
    avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, date_trunc('month', date_listed)::DATE AS listing_month FROM ${latest_staged_rows})
GROUP BY CUBE (borough, tenure_type, listing_month)
HAVING count(*) > 0
