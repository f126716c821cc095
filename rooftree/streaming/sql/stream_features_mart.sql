SELECT * EXCLUDE (ingest_date) FROM ${feature_rows}
QUALIFY ingest_date = min(ingest_date) OVER (PARTITION BY id, date_listed)
