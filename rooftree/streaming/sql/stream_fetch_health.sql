WITH periods AS (
    SELECT html, contains(html, '"status":404') AS is_gone,
        time_bucket(INTERVAL 10 MINUTES, fetched_at) - to_minutes(unnest([0, 10, 20])) AS starts_at
    FROM (SELECT DISTINCT page_id, fetched_at, html FROM listing_pages)
)
SELECT strftime(starts_at, '%Y-%m-%d %H:%M') AS period_start, count(*) AS n_pages,
    count(*) FILTER (html IS NULL) AS n_failed,
    count(*) FILTER (is_gone) AS n_not_found,
    count(*) FILTER (NOT is_gone AND NOT contains(html, 'PAGE_MODEL =')) AS n_no_marker
FROM periods
GROUP BY starts_at
