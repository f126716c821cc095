WITH judged AS (
    SELECT row_id,
        list(column_name) FILTER (NOT fits) AS faults,
        map(list(column_name), list(if(fits, number, NULL))) AS numbers
    FROM ${scraped_numbers}
    GROUP BY row_id
)
SELECT row_id, faults IS NULL AS is_accepted,
    nullif(array_to_string([
        name FOR name IN [
            'id', 'price', 'size_sqm', 'bedrooms', 'bathrooms', 'ground_rent', 'service_charge',
            'lease_length_years', 'distance_from_nearest_station_miles',
            'distance_from_second_nearest_station_miles',
            'distance_from_third_nearest_station_miles'
        ] IF list_contains(faults, name)
    ], ','), '') AS bad_columns,
    numbers['id']::BIGINT AS id,
    numbers['price']::BIGINT AS price,
    numbers['size_sqm']::DOUBLE AS size_sqm,
    numbers['bedrooms']::DOUBLE AS bedrooms,
    numbers['bathrooms']::DOUBLE AS bathrooms,
    numbers['ground_rent']::DOUBLE AS ground_rent,
    numbers['service_charge']::DOUBLE AS service_charge,
    numbers['lease_length_years']::DOUBLE AS lease_length_years,
    numbers['distance_from_nearest_station_miles']::DOUBLE
        AS distance_from_nearest_station_miles,
    numbers['distance_from_second_nearest_station_miles']::DOUBLE
        AS distance_from_second_nearest_station_miles,
    numbers['distance_from_third_nearest_station_miles']::DOUBLE
        AS distance_from_third_nearest_station_miles
FROM judged
