WITH keywords AS (
    SELECT DISTINCT lower(trim(unnest(string_split(keywords, ',')), ' ')) AS keyword
    FROM search_requests
),
homes AS (SELECT price, lower(coalesce(description, '')) AS text FROM ${latest_landed_rows})
SELECT keyword,
    (SELECT count(*) FROM homes WHERE contains(text, keyword)) AS n_with,
    (SELECT avg(price) FROM homes WHERE contains(text, keyword)) AS avg_price_with,
    (SELECT avg(price) FROM homes WHERE NOT contains(text, keyword)) AS avg_price_without
FROM keywords
WHERE keyword <> ''
