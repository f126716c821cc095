WITH offered AS (
    SELECT ingest_date, ingest_date = min(ingest_date) OVER (PARTITION BY id, date_listed) AS is_new
    FROM ${feature_rows}
),
days AS (
    SELECT ingest_date, count(is_new) AS n_offered, count(*) FILTER (is_new) AS n_appended
    FROM (SELECT DISTINCT ingest_date FROM raw_listings) LEFT JOIN offered USING (ingest_date)
    GROUP BY ingest_date
)
SELECT *, (sum(n_appended) OVER (ORDER BY ingest_date))::BIGINT AS mart_rows FROM days
