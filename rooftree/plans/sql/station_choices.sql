-- Each property's latest staged row with the station that the mart calls nearest.
WITH distances AS (
    SELECT *,
        distance_from_nearest_station_miles AS d1,
        distance_from_second_nearest_station_miles AS d2,
        distance_from_third_nearest_station_miles AS d3,
        CASE WHEN d1 <= d2 AND d1 < d3 THEN 1 WHEN d2 < d1 AND d2 < d3 THEN 2 ELSE 3 END AS chosen
    FROM ${latest_staged_rows}
)
SELECT id, date_listed, price, price_per_bedroom, postcode, borough,
    [nearest_station, second_nearest_station, third_nearest_station][chosen] AS nearest_station,
    [d1, d2, d3][chosen] AS distance_from_nearest_station,
    round(d1 + d2 + d3, 2) AS total_distance_from_three_nearest_stations
FROM distances
