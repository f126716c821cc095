WITH clues AS (
    SELECT outcode, incode, count(*) AS n_rows, unnest(['respelt', 'outcode']) AS basis,
        unnest([outcode || ' ' || incode, outcode]) AS clue
    FROM raw_listings AS listing
    ANTI JOIN postcode_lookup ON postcode = listing.outcode || ' ' || incode
    GROUP BY outcode, incode
),
known AS (
    SELECT borough, unnest(['respelt', 'outcode']) AS basis, unnest([postcode, outcode]) AS code
    FROM postcode_lookup
    WHERE borough IS NOT NULL
),
votes AS (
    SELECT outcode, incode, n_rows, clues.basis, borough, count(*) AS n_votes
    FROM clues
    JOIN known ON known.basis = clues.basis
        AND translate(code, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            = translate(clue, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    GROUP BY ALL
)
SELECT * EXCLUDE (n_votes),
    n_votes / sum(n_votes) OVER (PARTITION BY outcode, incode, basis) AS share
FROM votes
QUALIFY row_number() OVER (
    PARTITION BY outcode, incode ORDER BY basis = 'outcode', n_votes DESC, borough
) = 1
