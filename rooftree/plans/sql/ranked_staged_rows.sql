-- Staged rows with the rank of their listing, 1 for the property's most recent.
SELECT *,
    rank() OVER (
        PARTITION BY id
        ORDER BY date_listed DESC NULLS LAST, ingest_date DESC, property_link, address, outcode,
            incode, price, listing_type, listing_date, property_type, size_sqm, bedrooms,
            bathrooms, ground_rent, service_charge, tenure_type, lease_length_years, estate_agent,
            nearest_station, distance_from_nearest_station_miles,
            second_nearest_station, distance_from_second_nearest_station_miles,
            third_nearest_station, distance_from_third_nearest_station_miles, description
    ) AS recency
FROM ${staged_rows}
