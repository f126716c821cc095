WITH history AS (SELECT * FROM raw_listings),
first_run AS (
    WITH raw_listings AS (SELECT * FROM history WHERE ingest_date <= DATE '2024-03-31')
    SELECT *, 1 AS run_no FROM ${stations_mart}
),
second_run AS (
    WITH raw_listings AS (SELECT * FROM history WHERE ingest_date <= DATE '2024-05-31')
    SELECT *, 2 AS run_no FROM ${stations_mart}
),
last_run AS (SELECT *, 3 AS run_no FROM ${stations_mart})
SELECT * EXCLUDE (run_no)
FROM (FROM first_run UNION ALL FROM second_run UNION ALL FROM last_run)
QUALIFY run_no = min(run_no) OVER (PARTITION BY id, date_listed)
