SELECT postcode, borough, travel_zone, outcode FROM postcode_lookup
