WITH days AS (SELECT ingest_date, n_rows FROM ${daily_activity}),
compared AS (
    SELECT *, (
        SELECT if(count(*) = 4, median(earlier.n_rows), NULL)
        FROM days AS earlier
        WHERE days.ingest_date - earlier.ingest_date IN (7, 14, 21, 28)
    ) AS usual_rows
    FROM days
)
SELECT *,
    CASE WHEN n_rows = 0 THEN 'missing'
        WHEN n_rows < usual_rows / 2 THEN 'small'
        WHEN n_rows > usual_rows * 2 THEN 'large'
    END AS finding
FROM compared
WHERE finding IS NOT NULL
