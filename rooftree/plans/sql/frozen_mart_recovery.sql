-- A run offers the rows of all earlier runs again. Only the first run with rows takes undated ones.
WITH offered AS (
    SELECT *,
        CASE WHEN ingest_date <= DATE '2024-03-31' THEN 1
            WHEN ingest_date <= DATE '2024-05-31' THEN 2
            ELSE 3
        END AS due
    FROM ${feature_rows}
),
opening AS (
    SELECT min(due) AS first_run, bool_or(due = 1 AND date_listed IS NULL) AS freezes FROM offered
),
timed AS (
    SELECT *, if(due = 2 AND freezes, 3, due) AS run_no FROM offered, opening
)
SELECT id, borough, date_listed, price, run_no, date_listed IS NULL AND run_no < 3 AS is_set_aside
FROM timed
WHERE date_listed IS NOT NULL OR run_no = first_run
QUALIFY run_no = min(run_no) OVER (PARTITION BY id, date_listed)
