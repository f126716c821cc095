WITH last_good AS (
    SELECT run_date, max(attempt) AS attempt FROM ${batch_schema_gate} WHERE n_bad = 0 GROUP BY ALL
),
held AS (
    SELECT run_date AS ingest_date, attempt AS source_attempt, typed.id, typed.price
    FROM scraped_rows
    JOIN last_good USING (run_date, attempt)
    JOIN ${row_schema_quarantine} AS typed USING (row_id)
    UNION ALL
    SELECT ingest_date, NULL, id, price
    FROM raw_listings ANTI JOIN last_good ON ingest_date = run_date
)
SELECT ingest_date, source_attempt, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
    sum(price)::BIGINT AS price_sum
FROM held
GROUP BY ingest_date, source_attempt
