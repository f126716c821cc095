WITH offered AS (
    SELECT *,
        CASE WHEN ingest_date <= DATE '2024-03-31' THEN 1
            WHEN ingest_date <= DATE '2024-05-31' THEN 2
            ELSE 3
        END AS run_no
    FROM ${feature_rows}
)
SELECT * EXCLUDE (ingest_date, run_no) FROM offered
QUALIFY run_no = min(run_no) OVER (PARTITION BY id, date_listed)
