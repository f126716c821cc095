-- Each property's most recent staged row.
SELECT * FROM ${ranked_staged_rows}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY recency, borough) = 1
