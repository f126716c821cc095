WITH distances AS (
    SELECT *,
        distance_from_nearest_station_miles AS d1,
        distance_from_second_nearest_station_miles AS d2,
        distance_from_third_nearest_station_miles AS d3
    FROM raw_listings
)
SELECT id, ingest_date,
    CASE WHEN d1 <= d2 AND d1 < d3 THEN 1 WHEN d2 < d1 AND d2 < d3 THEN 2 ELSE 3 END AS chosen_no,
    [nearest_station, second_nearest_station, third_nearest_station][chosen_no] AS chosen_station,
    [d1, d2, d3][chosen_no] AS chosen_distance,
    CASE least(d1, d2, d3) WHEN d1 THEN 1 WHEN d2 THEN 2 WHEN d3 THEN 3 END AS closest_no,
    round(d1 + d2 + d3, 2) AS total_distance
FROM distances
