-- Every landed row with its listing date as a date.
SELECT *,
    CASE WHEN regexp_full_match(listing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND NOT starts_with(listing_date, '0000')
        THEN try_cast(listing_date AS DATE)
    END AS date_listed
FROM raw_listings
