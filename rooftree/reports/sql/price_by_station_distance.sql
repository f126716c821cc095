WITH measured AS (
    SELECT price, unnest(['nearest', 'total']) AS measure,
        unnest([distance_from_nearest_station, total_distance_from_three_nearest_stations]) AS miles
    FROM ${stations_mart}
)
SELECT measure, floor(miles / 0.25)::BIGINT AS band_no, count(*) AS n_properties,
    avg(price) AS avg_price
FROM measured
GROUP BY measure, band_no
