WITH described AS (SELECT id, ingest_date, description FROM raw_listings WHERE description <> ''),
sharers AS (
    SELECT ingest_date, description, min(DISTINCT id, 2) AS least_ids FROM described GROUP BY ALL
),
texts AS (SELECT id, count(DISTINCT description) AS n_descriptions FROM described GROUP BY id)
SELECT id, ingest_date, count(*) AS n_suspect_rows,
    min(if(id = least_ids[1], least_ids[2], least_ids[1])) AS other_id, n_descriptions
FROM described JOIN sharers USING (ingest_date, description) JOIN texts USING (id)
WHERE len(least_ids) = 2 AND n_descriptions > 1
GROUP BY id, ingest_date, n_descriptions
