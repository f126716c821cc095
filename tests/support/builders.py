"""Test data builders for listings and pages. Tests override only the defaults they care about."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rooftree import schemas

DAY = date(2024, 3, 1)
NOON = datetime(2024, 3, 10, 12)

DESCRIPTION_CLASS = "STw8udCxUaBUMfOOZu0iL _3nPVwR0HZYQah5tkVJHFh5"
CARD_CLASS = "l-searchResult is-list"
LINK_CLASS = "propertyCard-priceLink propertyCard-salePrice"
NOT_FOUND_HTML = '<html><script>var answer = {"status":404};</script></html>'

BOROUGHS = {"E1 6AN": "Avermoor", "N1 9GU": "Corvenham"}


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(schema: StructType, rows: Iterable[dict]) -> DataFrame:
    spark = SparkSession.builder.getOrCreate()
    return spark.createDataFrame(make_arrow_table(schema, rows), schema.toNullable())


def df_from_tuples(ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as `id long, name string`."""
    schema = StructType.fromDDL(ddl)
    return make_df(schema, (dict(zip(schema.names, row)) for row in rows))


def evaluate(
    expression: Callable[[Column], Column], values: Iterable, data_type="string"
) -> dict:
    """Apply a column expression to each value and return a mapping of input to result."""
    # Force a shuffle so Spark runs generated code instead of evaluating during query planning.
    df = df_from_tuples(f"value {data_type}", zip(values)).repartition(2)
    return dict(df.select("value", expression(df.value)).collect())


def listing(id: int, postcode: str = "E1 6AN", stations=None, **changes) -> dict:
    """Build a raw listing row. `stations` holds three (name, distance in miles) pairs."""
    outcode, incode = postcode.split(" ")
    names, distances = zip(*(stations or [("A", 0.1), ("B", 0.2), ("C", 0.3)]))
    return {
        "id": id,
        "property_link": f"https://homes.example/properties/{id}",
        "address": f"{id} Mill Lane",
        "outcode": outcode,
        "incode": incode,
        "price": 500_000,
        "listing_type": "Added",
        "listing_date": DAY.isoformat(),
        "property_type": "Flat",
        "size_sqm": 65.0,
        "bedrooms": 2.0,
        "bathrooms": 1.0,
        "ground_rent": 100.0,
        "service_charge": 1500.0,
        "tenure_type": "LEASEHOLD",
        "lease_length_years": 95.0,
        "estate_agent": "Oak & Ash",
        **dict(zip(schemas.STATION_NAMES, names)),
        **dict(zip(schemas.STATION_DISTANCES, distances)),
        "description": "A bright flat.",
        "ingest_date": DAY,
        **changes,
    }


def listings(*rows: dict) -> DataFrame:
    return make_df(schemas.RAW_LISTINGS, rows)


def lookup(*extra_pairs: tuple[str | None, str | None]) -> DataFrame:
    """Build a lookup of the two default postcodes plus any extra (postcode, borough) pairs."""
    pairs = [*BOROUGHS.items(), *extra_pairs]
    rows = (
        {"postcode": code, "borough": name, "travel_zone": "1"} for code, name in pairs
    )
    return make_df(schemas.POSTCODE_LOOKUP, rows)


def postcode_csv_df(*lines: str) -> DataFrame:
    rows = (
        {"line_no": line_no, "csv_line": line}
        for line_no, line in enumerate(lines, start=7)
    )
    return make_df(schemas.POSTCODE_CSV, rows)


def scraped_row(row_id: int, run_date: date = DAY, attempt: int = 1, **changes) -> dict:
    raw_fields = {name: str(value) for name, value in listing(row_id).items()}
    return {
        **raw_fields,
        "row_id": row_id,
        "run_date": run_date,
        "attempt": attempt,
        **changes,
    }


def search_request(request_id: int, **changes) -> dict:
    defaults = {
        "run_date": NOON.date(),
        "location_identifier": "OUTCODE^E1",
        "test_run": False,
    }
    return {"request_id": request_id, **defaults, **changes}


def listing_path(id: int) -> str:
    return f"/properties/{4_000_000 + id}"


def listing_url(id: int) -> str:
    return "https://homes.example" + listing_path(id)


def card_html(href: str) -> str:
    return f'<div class="{CARD_CLASS}"><div><a class="{LINK_CLASS}" href="{href}">£</a></div></div>'


def search_html(ids: Iterable[int], result_count: str = "2") -> str:
    """Build a search results page with an advert followed by the given listings."""
    cards = "".join(card_html(listing_path(id)) for id in [999, *ids])
    return f'<html><span class="searchHeader-resultCount">{result_count}</span>{cards}</html>'


def search_page(search_page_id: int, html: str | None, **changes) -> dict:
    defaults = {"request_id": 1, "start_index": 0, "fetched_at": NOON}
    return {"search_page_id": search_page_id, "html": html, **defaults, **changes}


def page_model(**changes) -> dict:
    return {
        "prices": {"primaryPrice": "£450,000"},
        "address": {"displayAddress": "1 Mill Lane", "outcode": "E1", "incode": "6AN"},
        "customer": {"companyName": "Oak & Ash"},
        "listingHistory": {"listingUpdateReason": "Added today"},
        "nearestStations": [{"name": name, "distance": 0.5} for name in "ABC"],
        "bedrooms": 2,
        "bathrooms": 1,
        "sizings": [{"unit": "sqm", "minimumSize": 65}],
        "tenure": {"tenureType": "LEASEHOLD", "yearsRemainingOnLease": 95},
        "livingCosts": {"annualGroundRent": 100, "annualServiceCharge": 1500},
        "infoReelItems": [{"type": "PROPERTY_TYPE", "primaryText": "Flat"}],
        **changes,
    }


def model_script(model: object, tail: str = "") -> str:
    return f"<script>window.PAGE_MODEL = {json.dumps({'propertyData': model})}{tail}\n</script>"


def listing_html(description: str = "A bright flat.", **changes) -> str:
    description_html = f'<div class="{DESCRIPTION_CLASS}">{description}</div>'
    return f"<html><body>{description_html}{model_script(page_model(**changes))}</body></html>"


def listing_page(page_id: int, **changes) -> dict:
    defaults = {"request_id": 1, "url": listing_url(page_id), "fetched_at": NOON}
    return {"page_id": page_id, "html": listing_html(), **defaults, **changes}


def listing_pages(*rows: dict) -> DataFrame:
    return make_df(schemas.LISTING_PAGES, rows)
