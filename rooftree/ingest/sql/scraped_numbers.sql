-- One row per numeric value of a scraped row, and whether it fits its column.
WITH cells AS (
    SELECT * FROM scraped_rows UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (
            id, price, size_sqm, bedrooms, bathrooms, ground_rent, service_charge,
            lease_length_years, distance_from_nearest_station_miles,
            distance_from_second_nearest_station_miles, distance_from_third_nearest_station_miles
        )
    )
)
SELECT row_id, column_name, nullif(trim(text, ' '), 'nan') AS number,
    CASE WHEN column_name IN ('id', 'price')
        THEN try_cast(number AS BIGINT) IS NOT NULL AND regexp_full_match(number, '[+-]?[0-9]+')
        ELSE number IS NULL
            OR regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    END AS fits
FROM cells
