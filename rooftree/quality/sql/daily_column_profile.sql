WITH whole_numbers AS (
    FROM (SELECT ingest_date, id, price FROM raw_listings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (id, price))
),
fractions AS (
    FROM raw_listings UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            size_sqm, bedrooms, bathrooms, ground_rent, service_charge, lease_length_years,
            distance_from_nearest_station_miles, distance_from_second_nearest_station_miles,
            distance_from_third_nearest_station_miles
        )
    )
),
texts AS (
    FROM raw_listings UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            property_link, address, outcode, incode, listing_type, listing_date, property_type,
            tenure_type, estate_agent, nearest_station, second_nearest_station,
            third_nearest_station, description
        )
    )
)
SELECT ingest_date, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
    count(DISTINCT value) AS n_distinct, min(value) AS min_value, max(value) AS max_value
FROM fractions GROUP BY ingest_date, column_name
UNION ALL
SELECT ingest_date, column_name, count(*), count(*) - count(value), count(DISTINCT value),
    min(value), max(value)
FROM whole_numbers GROUP BY ingest_date, column_name
UNION ALL
SELECT ingest_date, column_name, count(*), count(*) - count(value), count(DISTINCT value),
    NULL, NULL
FROM texts GROUP BY ingest_date, column_name
