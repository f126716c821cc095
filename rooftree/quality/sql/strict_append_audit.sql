WITH offered AS (SELECT id, date_listed, ingest_date FROM ${feature_rows}),
trials AS (
    SELECT target, date_listed,
        ingest_date <= DATE '2024-03-31'
            AND (target = 'all' OR target = 'dated' AND date_listed IS NOT NULL) AS is_stored,
        NOT bool_or(is_stored) OVER (PARTITION BY target, id, date_listed) AS is_lacking
    FROM (SELECT *, unnest(['all', 'dated', 'empty']) AS target FROM offered)
),
counts AS (
    SELECT target,
        count(*) FILTER (is_stored) AS n_target,
        count(*) FILTER (is_lacking) AS n_safe,
        count(date_listed) FILTER (is_lacking) AS n_dated,
        count(*) FILTER (is_stored AND date_listed IS NULL) > 0 AS is_frozen
    FROM (SELECT unnest(['all', 'dated', 'empty']) AS target) LEFT JOIN trials USING (target)
    GROUP BY target
)
SELECT target, n_target,
    CASE WHEN n_target = 0 THEN n_safe WHEN is_frozen THEN 0 ELSE n_dated END AS n_strict,
    n_safe, is_frozen
FROM counts
