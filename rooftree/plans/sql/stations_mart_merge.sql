WITH history AS (SELECT * FROM raw_listings),
outdated AS (
    WITH raw_listings AS (SELECT * FROM history WHERE ingest_date <= DATE '2024-04-30')
    SELECT id, date_listed, price, nearest_station FROM ${stations_mart}
),
fresh AS (SELECT id, date_listed, price, nearest_station FROM ${stations_mart})
SELECT id, if(id IN (SELECT id FROM outdated), 'update', 'insert') AS action, * EXCLUDE (id)
FROM (FROM fresh EXCEPT FROM outdated)
UNION ALL
SELECT id, 'delete', * EXCLUDE (id) FROM outdated ANTI JOIN fresh USING (id)
