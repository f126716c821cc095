WITH followed AS (
    SELECT cut_on,
        (coalesce(cut_on, (SELECT max(ingest_date) FROM raw_listings)) - first_seen) // 7
            AS end_week
    FROM ${first_price_cuts}
),
weeks AS (
    SELECT week_no::INTEGER AS week_no, count(*) AS n_at_risk,
        count(cut_on) FILTER (end_week = week_no) AS n_cut
    FROM (SELECT *, unnest(generate_series(0, end_week)) AS week_no FROM followed)
    GROUP BY week_no
)
SELECT *, product(1 - n_cut / n_at_risk) OVER (ORDER BY week_no) AS share_uncut FROM weeks
