SELECT ingest_date,
    count(*) FILTER (days IS NULL) AS n_undated,
    count(*) FILTER (days < 0) AS n_ahead,
    count(*) FILTER (days IN (0, 1)) AS n_on_time,
    count(*) FILTER (days BETWEEN 2 AND 14) AS n_late,
    count(*) FILTER (days > 14) AS n_very_late,
    max(days)::INTEGER AS max_lag_days,
    count(DISTINCT date_listed) AS n_dates
FROM (SELECT *, ingest_date - date_listed AS days FROM ${dated_listings})
GROUP BY ingest_date
