WITH medians AS (
    SELECT borough, nearest_station, count(*) AS n_properties, median(price::DOUBLE) AS median_price
    FROM ${stations_mart}
    WHERE borough IS NOT NULL
    GROUP BY borough, nearest_station
)
SELECT borough,
    (row_number() OVER (PARTITION BY borough ORDER BY median_price DESC, nearest_station))::INTEGER
        AS rank_no,
    nearest_station, n_properties, median_price
FROM medians
QUALIFY rank_no <= 5
