"""Generate small edge-case tables with many nulls, ties, duplicates, boundary values and hot keys.

Values are sampled from short lists to force collisions. All data, including the malformed pages,
is synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from rooftree.schemas import STATION_DISTANCES, STATION_NAMES
from rooftree.sources.inputs import INPUT_SCHEMAS, input_path
from tests.support import builders as make

LONG_TEXT = "A Garden flat with 100% charm & a café, " * 3

LOOKUP = [
    ("E1 6AN", "Avermoor", "1"),
    ("E1 7BB", "Avermoor", "2"),
    ("E1 7BB", "Avermoor", "2"),
    ("N1 6AN", "Wyndréy", "1"),
    ("N1 6AN", "Corvenham", "3"),
    ("N1 6AN", None, None),
    ("N1 7BB", None, "4"),
    ("S2 6AN", "Orlwick, Old Town", None),
    ("S27BB", 'The "Ness"', "5"),
    (" E1 6AN", "Padded", "5"),
    (" ", "Blank", "6"),
    ("", "Empty", "6"),
    (None, "Nowhere", "7"),
]

LOOKUP_LINES = [
    "Code,Live,District,Zone,Area,Out",
    "E1 6AN,Yes,Avermoor,1,E,E1",
    "E1 6AN,Yes,Avermoor,1,E,E1",
    'E1 7BB,Yes,"Orlwick, Old Town",2,E,E1,one,too many',
    '"N1 6AN","No","The ""Ness""","",N,N1',
    "N1 7BB,Yes",
    "",
    " \t ",
    " S2 6AN , Yes , Wyndréy ,3,S,S2",
    ",,,,,",
    "#1 1AA,No,back\\slash,null,NULL,\\N",
]

LISTING_VALUES = {
    "property_link": ["https://homes.example/a", "https://homes.example/b"],
    "address": [
        "1 Mill Lane",
        "1 Mill Ln",
        "Flat 2, Élm Court",
        "～ Row",
        "😀 Row",
        "",
        None,
    ],
    "outcode": ["E1"] * 6 + ["N1", "N1", "S2", "S2", "e1", "", "ZZ", None],
    "incode": ["6AN"] * 6 + ["7BB", "7BB", "", None],
    "price": [
        0,
        1,
        95_000,
        100_000,
        250_001,
        300_000,
        475_000,
        500_000,
        640_000,
        2**31,
        10**12,
    ],
    "listing_type": ["Added", "Reduced", "added", "Featured", "", None],
    "property_type": ["Flat"] * 4
    + ["Semi-Detached", "FLAT", "Block of Apartments", "N/A", None],
    "size_sqm": [
        None,
        -5.0,
        0.0,
        19.99,
        20.0,
        65.0,
        65.0,
        72.5,
        300.0,
        319.9,
        320.0,
        700.0,
    ],
    "bedrooms": [None, -1.0, 0.0, 1.0, 2.0, 2.0, 2.0, 2.5, 11.0, 12.0],
    "bathrooms": [None, 0.0, 1.0, 1.5, 2.0],
    "ground_rent": [None, -10.0, 0.0, 250.0],
    "service_charge": [
        None,
        -1.0,
        0.0,
        0.5,
        1000.0,
        11_999.9,
        12_000.0,
        12_999.0,
        13_000.0,
    ],
    "tenure_type": [
        "LEASEHOLD",
        "Leasehold",
        " leasehold",
        "SHARE_OF_FREEHOLD",
        "",
        None,
    ],
    "lease_length_years": [
        None,
        -3.0,
        0.0,
        20.0,
        79.5,
        119.9,
        120.0,
        239.0,
        240.0,
        259.9,
        260.0,
    ],
    "estate_agent": ["Oak", "oak", " OAK ", "\tOak", "Élan", "Zed", " ", "", None],
    **dict.fromkeys(
        STATION_NAMES, ["A"] * 5 + ["B", "B", "C", "C", "a", "É", "", None]
    ),
    **dict.fromkeys(
        STATION_DISTANCES, [0.0, 0.1, 0.1, 0.25, 0.25, 0.5, 0.51, 1.15, -0.1, None]
    ),
    "description": [
        None,
        "",
        "garden",
        "GARDEN.*",
        'a "pool"\n',
        LONG_TEXT,
        LONG_TEXT + "!",
    ],
}
EDGE_CASE_DATES = [
    None,
    "1970-01-01",
    "1500-06-15",
    "9999-12-31",
    "2024-02-30",
    "2024-3-1",
    "2024",
    "",
]
FILE_DAYS = [
    date.fromisoformat(f"2024-{day}")
    for day in "01-01 01-31 02-01 02-29 03-31 04-01 04-02 04-30 05-31 06-01 06-02 08-30".split()
]

EDGE_CASE_NUMBERS = ["nan", " nan ", None, " 2 ", "20e-1", "+.5", "2.", "-0"]
INVALID_NUMBERS = [
    "POA",
    "",
    "1,204",
    "2d",
    "NaN",
    "inf",
    "٢",
    "2\n",
    "1_0",
    "0x1F",
    "1e",
    "9" * 20,
]

HTML_FRAGMENTS = [
    "<script>var box = \"<div class='{description}'>quoted</div>\";</script>",
    '<!-- <div class="{description}">hidden</div> <script>PAGE_MODEL = 1</script> -->',
    "<p>PAGE_MODEL = not in a script, and 1 < 2</p>",
    '<div class="{description} more">longer class</div>',
    "<div title=\"a > b\" class='{description}'>First<br/><b>bold</b><!-- no --></div>",
    '<DIV CLASS="{description}"><div>a<div>b</div></div>c &amp;lt; &nbsp;&#163;&#x1F600;</DIV>',
    '<div class="{description}"></div>',
    '<div data-class="{description}">other attribute</div>',
    '<div class="{description}"> R&D &bogus; &eacute;\r\n\t$1 \\n</div><div>after</div>',
]
PAGE_MODEL_VALUES = {
    "prices": [
        {"primaryPrice": text} for text in ("POA", "£1", "", "£" + "9" * 19, None, " 5")
    ],
    "address": [
        None,
        {},
        {"outcode": "N1", "incode": "6AN", "displayAddress": "PAGE_MODEL = x"},
    ],
    "customer": [None, {"companyName": None}, {"companyName": ' É "q" '}],
    "listingHistory": [
        {"listingUpdateReason": reason}
        for reason in (
            None,
            "",
            "Reduced yesterday",
            "Added Today",
            "Added today ",
            " Added on 1/2/2024",
            "Added on 31/02/2024",
            "Added on 01/02/24",
            "29/02/2024",
        )
    ],
    "nearestStations": [
        None,
        [],
        [
            {"name": "A", "distance": 0.125},
            {"name": "B"},
            {"name": "C", "distance": None},
        ],
        [{"name": None, "distance": 0.375}, {"name": "B", "distance": "0.5"}, None],
        [{"name": name, "distance": 1} for name in "ABCD"],
    ],
    "bedrooms": [None, "3", 2.5, "many"],
    "bathrooms": [None, "2", 0, "nan"],
    "sizings": [
        None,
        [{"unit": "sqm", "minimumSize": 65}, {"unit": "sqm", "minimumSize": "66.5"}],
        [
            {"unit": "sqm", "minimumSize": 65},
            {"unit": "sqm"},
            {"unit": "SQM", "minimumSize": 1},
        ],
    ],
    "tenure": [
        None,
        *({"yearsRemainingOnLease": years} for years in (0, "0", 0.0, "99", None)),
    ],
    "livingCosts": [
        None,
        {"annualGroundRent": 0},
        {"annualServiceCharge": "Ask agent"},
    ],
    "infoReelItems": [
        None,
        [{"type": "BEDROOMS", "primaryText": "2"}],
        [{"type": "Property_Type", "primaryText": text} for text in (None, "Flat")],
    ],
}
CARD_TEMPLATES = [
    '<div class="{card}"><a class="{link}" href="{path}">£</a></div>',
    "<div id=x class='{card}'><div></div><a href='{path}' class='{link}'>£</a></div>",
    '<div class="{card}"><a class="{link}" href="{path}?a=1&amp;b=2"></a>'
    '<a class="{link}" href="/second"></a></div>',
    '<div class="{card}"><a class="photo" href="{path}"></a></div><a class="{link}" href="/out">',
    '<div class="{card} is-hidden"><a class="{link}" href="{path}">£</a></div>',
]


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write every input table, using an empty table for any not provided."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make.make_arrow_table(schema, tables.get(name, [])),
            input_path(folder, name),
        )
    return folder


def write_awkward_tables(folder: Path, seed: int = 0) -> Path:
    rng = Random(seed)
    postcode_rows = [
        {
            "postcode": code,
            "borough": borough,
            "travel_zone": zone,
            "outcode": code and code[:2],
        }
        for code, borough, zone in LOOKUP
    ]
    return write_tables(
        folder,
        raw_listings=_add_duplicates(rng, [_random_listing(rng) for _ in range(1500)]),
        scraped_rows=[_random_scraped_row(rng, row_id) for row_id in range(150)],
        search_requests=[
            _random_search_request(rng, request_id) for request_id in range(12)
        ],
        search_pages=[_random_search_page(rng, page_id) for page_id in range(70)],
        listing_pages=_add_duplicates(
            rng, [_random_listing_page(rng, page_id) for page_id in range(400)]
        ),
        postcode_lookup=postcode_rows,
        postcode_csv=[
            {"line_no": index - 3, "csv_line": line}
            for index, line in enumerate(LOOKUP_LINES)
        ][::-1],
        later_listings=_add_duplicates(
            rng,
            [
                _random_listing(rng) | {"id": 400 + _random_skewed_key(rng, 150)}
                for _ in range(300)
            ],
        ),
    )


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _random_skewed_key(rng: Random, n_keys: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randrange(n_keys)


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp near midnight, on a grid aligned with period boundaries and deadlines."""
    offset = timedelta(
        minutes=10 * rng.randrange(-9, 9), microseconds=rng.choice([0, 0, 1])
    )
    return datetime(2024, 8, 31) + offset


def _random_listing(rng: Random) -> dict:
    ingest_date = rng.choice(FILE_DAYS)
    listing_date = ingest_date - timedelta(
        days=rng.choice([0, 0, 0, 1, 2, 14, 15, 28, 90, -3])
    )
    return {
        "id": _random_skewed_key(rng, 450) - 5,
        **{name: rng.choice(values) for name, values in LISTING_VALUES.items()},
        "listing_date": (
            rng.choice(EDGE_CASE_DATES) if rng.random() < 0.1 else str(listing_date)
        ),
        "ingest_date": ingest_date,
    }


def _random_scraped_row(rng: Random, row_id: int) -> dict:
    day = rng.choice([1, 2, 3, 4])
    attempt = rng.choice([1, 2, 3])
    overrides = {
        "id": rng.choice(["7", " +7 ", "-8", str(2**63 - 1)]),
        "size_sqm": rng.choice(EDGE_CASE_NUMBERS),
        "listing_date": rng.choice(EDGE_CASE_DATES),
        "description": rng.choice(LISTING_VALUES["description"]),
    }
    if day == 1 or day == attempt:
        for column in rng.sample(["id", "price", "bedrooms", *STATION_DISTANCES], 2):
            overrides[column] = rng.choice(INVALID_NUMBERS + EDGE_CASE_NUMBERS)
    return make.scraped_row(row_id, date(2024, 6, day), attempt, **overrides)


def _random_search_request(rng: Random, request_id: int) -> dict:
    age_limits = ["", None, "1", "2", "3", "01", "7", " 1", "14"]
    return make.search_request(
        request_id,
        property_types=rng.choice([None, "", "flat,semi-detached"]),
        max_days_since_added=age_limits[request_id % len(age_limits)],
        keywords=rng.choice(
            [None, "", "Garden, CAFÉ,,100%", "a b&c,~*+,.*", '"pool", 😀']
        ),
        test_run=request_id % 4 == 2,
    )


def _random_search_page(rng: Random, page_id: int) -> dict:
    cards = "".join(
        rng.choice(CARD_TEMPLATES).format(
            card=make.CARD_CLASS,
            link=make.LINK_CLASS,
            path=make.listing_path(rng.randrange(6)),
        )
        for _ in range(rng.randrange(8))
    )
    count = rng.choice(["0", "48", "49", " 1,204\n", "<b>9</b>7", "many", "", "1" * 10])
    html = f'<html><span class="searchHeader-resultCount">{count}</span><div>{cards}</div></html>'
    return make.search_page(
        page_id,
        rng.choice([html] * 8 + [None, "<html>Try later</html>"]),
        request_id=_random_skewed_key(rng, 14),
        start_index=rng.choice([0, 0, 48, 96]),
        fetched_at=_random_timestamp(rng),
    )


def _random_listing_page(rng: Random, page_id: int) -> dict:
    override_keys = rng.sample(sorted(PAGE_MODEL_VALUES), 3)
    model = make.page_model(
        **{key: rng.choice(PAGE_MODEL_VALUES[key]) for key in override_keys}
    )
    model.pop(rng.choice([*PAGE_MODEL_VALUES, *[None] * 10]), None)
    script = make.model_script(model)
    malformed_scripts = [
        "",
        script[:60] + "</script>",
        make.model_script(model, tail="; start();"),
        make.model_script(model, tail=", {}"),
        make.model_script([model]),
        "<script>if (PAGE_MODEL == null) wait();</script>" + script,
        script + make.NOT_FOUND_HTML,
    ]
    body = "".join(rng.sample(HTML_FRAGMENTS, 2)).format(
        description=make.DESCRIPTION_CLASS
    )
    guarded_script = script.replace(
        "<script>", "<script>if (window.PAGE_MODEL == null) "
    )
    html = f"<html>{body}{rng.choice([script] * 20 + [guarded_script] * 5 + malformed_scripts)}</html>"
    url = make.listing_url(_random_skewed_key(rng, 8))
    return make.listing_page(
        page_id,
        request_id=_random_skewed_key(rng, 14),
        url=rng.choice(
            [url] * 8 + [url + "?a=1&b=2", "/123456/x", "/12/" + "1234567890" * 2]
        ),
        fetched_at=_random_timestamp(rng),
        html=None if rng.random() < 0.05 else html,
    )
