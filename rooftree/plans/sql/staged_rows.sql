-- Every pair of a landed row and a lookup row with its postcode.
SELECT listing.*, lookup.postcode, lookup.borough, lookup.travel_zone,
    CASE WHEN bedrooms > 0 THEN try_cast(round(price / bedrooms) AS BIGINT)
        ELSE price
    END AS price_per_bedroom
FROM ${dated_listings} AS listing
JOIN postcode_lookup AS lookup ON lookup.postcode = listing.outcode || ' ' || listing.incode
