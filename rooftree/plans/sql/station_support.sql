SELECT nearest_station, count(*) AS n_properties,
    count(total_distance_from_three_nearest_stations) AS n_complete,
    count(*) >= 5 AS is_supported
FROM ${station_choices}
WHERE nearest_station IS NOT NULL
GROUP BY nearest_station
