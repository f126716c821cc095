SELECT id, property_link, address, outcode, postcode, price, price_per_bedroom, listing_type,
    date_listed, property_type, size_sqm, bedrooms, bathrooms, ground_rent, service_charge,
    tenure_type, lease_length_years, estate_agent,
    nearest_station, distance_from_nearest_station_miles,
    second_nearest_station, distance_from_second_nearest_station_miles,
    third_nearest_station, distance_from_third_nearest_station_miles, description, borough
FROM ${staged_rows}
