SELECT nearest_station, count(*) AS n_properties, avg(price) AS avg_price,
    avg(price_per_bedroom) AS avg_price_per_bedroom,
    avg(distance_from_nearest_station) AS avg_distance,
    avg(total_distance_from_three_nearest_stations) AS avg_total_distance
FROM ${stations_mart}
GROUP BY nearest_station
