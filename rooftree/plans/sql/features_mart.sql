SELECT * EXCLUDE (ingest_date) FROM ${feature_rows}
