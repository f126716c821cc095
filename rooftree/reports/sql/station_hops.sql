WITH RECURSIVE named AS (
    SELECT id, nearest_station AS s1, second_nearest_station AS s2, third_nearest_station AS s3
    FROM raw_listings
),
stations AS (
    SELECT station, count(DISTINCT id) FILTER (station = s1) AS n_properties
    FROM (SELECT id, s1, unnest([s1, s2, s3]) AS station FROM named)
    WHERE station IS NOT NULL
    GROUP BY station
),
neighbours AS (
    SELECT station, neighbour
    FROM (
        SELECT id, unnest([s1, s1, s2, s2, s3, s3]) AS station,
            unnest([s2, s3, s1, s3, s1, s2]) AS neighbour
        FROM named
    )
    WHERE station <> neighbour
    GROUP BY station, neighbour
    HAVING count(DISTINCT id) >= 2
),
walks AS (
    (SELECT station, 0 AS hops FROM stations WHERE n_properties > 0
        ORDER BY n_properties DESC, station LIMIT 1)
    UNION
    SELECT neighbour, hops + 1
    FROM walks JOIN neighbours USING (station)
    WHERE hops < (SELECT count(*) FROM stations)
)
SELECT station,
    (SELECT min(hops) FROM walks WHERE walks.station = stations.station) AS hops,
    (SELECT count(*) FROM neighbours WHERE neighbours.station = stations.station) AS n_neighbours,
    n_properties
FROM stations
