WITH asked AS (
    SELECT request_id, location_identifier,
        coalesce(property_types, 'bungalow,detached,flat,park-home,semi-detached,terraced')
            AS types,
        coalesce(max_days_since_added, '1') AS age_limit,
        coalesce(keywords, '') AS words
    FROM search_requests
)
SELECT request_id, age_limit IN ('', '1', '3', '7', '14') AS is_valid,
    CASE WHEN is_valid THEN replace(
        'https://homes.example/property-for-sale/find.html'
        || '?locationIdentifier=' || url_encode(location_identifier)
        || '&index=0&propertyTypes=' || url_encode(types)
        || '&maxDaysSinceAdded=' || age_limit
        || '&numberOfPropertiesPerPage=48&keywords=' || url_encode(words),
        '%20', '+'
    ) END AS url
FROM asked
