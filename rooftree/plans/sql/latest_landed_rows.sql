-- Each property's most recent row, whether or not its postcode is known.
SELECT * FROM ${dated_listings}
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY date_listed DESC NULLS LAST, ingest_date DESC, property_link, address, outcode,
        incode, price, listing_type, listing_date, property_type, size_sqm, bedrooms,
        bathrooms, ground_rent, service_charge, tenure_type, lease_length_years, estate_agent,
        nearest_station, distance_from_nearest_station_miles,
        second_nearest_station, distance_from_second_nearest_station_miles,
        third_nearest_station, distance_from_third_nearest_station_miles, description
) = 1
