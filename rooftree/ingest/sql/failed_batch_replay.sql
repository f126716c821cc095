WITH lost AS (
    SELECT run_date, max(attempt) AS attempt FROM ${batch_schema_gate}
    GROUP BY run_date
    HAVING min(n_bad) > 0
),
typed AS (
    SELECT *, coalesce(string_split(bad_columns, ','), []) AS faults FROM ${row_schema_quarantine}
)
SELECT row_id, run_date, typed.id, property_link, address, outcode, incode, typed.price,
    listing_type, listing_date, property_type, typed.size_sqm, typed.bedrooms, typed.bathrooms,
    typed.ground_rent, typed.service_charge, tenure_type, typed.lease_length_years, estate_agent,
    nearest_station, typed.distance_from_nearest_station_miles,
    second_nearest_station, typed.distance_from_second_nearest_station_miles,
    third_nearest_station, typed.distance_from_third_nearest_station_miles,
    description, len(faults)::INTEGER AS n_nulled
FROM scraped_rows JOIN lost USING (run_date, attempt) JOIN typed USING (row_id)
WHERE NOT list_has_any(faults, ['id', 'price'])
