SELECT 'stg_postcode_lookup' AS model, count(*) AS n_rows, NULL::BIGINT AS price_sum
FROM postcode_lookup
UNION ALL SELECT 'stg_listings', count(*), sum(price)::BIGINT FROM ${staged_rows}
UNION ALL SELECT 'price_to_features', count(*), sum(price)::BIGINT FROM ${features_mart}
UNION ALL SELECT 'price_to_stations', count(*), sum(price)::BIGINT FROM ${stations_mart}
