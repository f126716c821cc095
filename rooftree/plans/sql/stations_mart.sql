SELECT * FROM ${station_choices}
QUALIFY count(nearest_station) OVER (PARTITION BY nearest_station) >= 5
    AND total_distance_from_three_nearest_stations IS NOT NULL
