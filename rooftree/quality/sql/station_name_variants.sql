WITH names AS (
    SELECT station, count(DISTINCT id) AS n_properties
    FROM raw_listings
    UNPIVOT (station FOR place IN (nearest_station, second_nearest_station, third_nearest_station))
    GROUP BY station
)
SELECT station,
    first_value(station) OVER (
        PARTITION BY lower(trim(station, ' ')) ORDER BY n_properties DESC, station
    ) AS usual_spelling,
    n_properties
FROM names
QUALIFY station <> usual_spelling
