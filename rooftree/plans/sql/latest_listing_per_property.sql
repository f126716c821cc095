SELECT id, date_listed, ingest_date, listing_type, price, postcode, borough, estate_agent, n_rows
FROM ${latest_staged_rows}
JOIN (SELECT id, count(*) AS n_rows FROM ${staged_rows} GROUP BY id) USING (id)
