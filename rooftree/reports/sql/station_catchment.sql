WITH stops AS (
    SELECT id, price,
        unnest([nearest_station, second_nearest_station, third_nearest_station]) AS station,
        unnest([
            distance_from_nearest_station_miles, distance_from_second_nearest_station_miles,
            distance_from_third_nearest_station_miles
        ]) AS miles
    FROM ${latest_landed_rows}
),
in_reach AS (
    SELECT id, price, station, min(miles) AS miles, count(*) OVER (PARTITION BY id) AS n_stations
    FROM stops
    WHERE station IS NOT NULL AND miles <= 0.5
    GROUP BY id, price, station
)
SELECT station, count(*) AS n_properties, count(*) FILTER (n_stations = 1) AS n_exclusive,
    avg(miles) AS avg_distance, avg(price) AS avg_price
FROM in_reach
GROUP BY station
