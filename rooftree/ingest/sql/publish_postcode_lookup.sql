WITH records AS (
    SELECT [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM postcode_csv
    WHERE line_no > (SELECT min(line_no) FROM postcode_csv) AND regexp_matches(csv_line, '\S')
)
SELECT fields[1] AS postcode, fields[2] AS in_use, fields[3] AS borough, fields[4] AS travel_zone,
    fields[5] AS postcode_area, fields[6] AS outcode
FROM records
