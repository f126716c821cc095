SELECT run_date, attempt, count(*) AS n_rows, count(bad_columns) AS n_bad,
    if(n_bad = 0, 'succeeded', 'failed') AS status,
    if(n_bad = 0, n_rows, 0) AS n_landed
FROM scraped_rows JOIN ${row_schema_quarantine} USING (row_id)
GROUP BY run_date, attempt
