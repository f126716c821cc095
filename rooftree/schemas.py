"""Explicit schemas for all input and persisted tables. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
# Fetch times are naive UTC timestamps, so the session time zone never shifts a page's date.
TIMESTAMP = TimestampNTZType()


def build_schema(
    *base_schemas: StructType, required: tuple[str, ...] = (), **columns: DataType
) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    new_fields = [
        StructField(name, dtype, name not in required)
        for name, dtype in columns.items()
    ]
    return StructType(base_fields + new_fields)


# One observation of a listing. Column order matters: it breaks ties between a property's rows.
LISTING = build_schema(
    required=("id", "price"),
    id=LONG,
    property_link=TEXT,
    address=TEXT,
    outcode=TEXT,
    incode=TEXT,
    price=LONG,
    listing_type=TEXT,
    listing_date=TEXT,
    property_type=TEXT,
    size_sqm=DOUBLE,
    bedrooms=DOUBLE,
    bathrooms=DOUBLE,
    ground_rent=DOUBLE,
    service_charge=DOUBLE,
    tenure_type=TEXT,
    lease_length_years=DOUBLE,
    estate_agent=TEXT,
    nearest_station=TEXT,
    distance_from_nearest_station_miles=DOUBLE,
    second_nearest_station=TEXT,
    distance_from_second_nearest_station_miles=DOUBLE,
    third_nearest_station=TEXT,
    distance_from_third_nearest_station_miles=DOUBLE,
    description=TEXT,
)

STATION_NAMES = ("nearest_station", "second_nearest_station", "third_nearest_station")
STATION_DISTANCES = tuple(f"distance_from_{name}_miles" for name in STATION_NAMES)

RAW_LISTINGS = build_schema(LISTING, ingest_date=DATE)

# Landed rows also record their lineage: a fetched page, a scraped batch, or neither. Pages
# ingested as part of a full crawl carry that crawl's `run_date`.
LANDED_LISTINGS = build_schema(
    RAW_LISTINGS, page_id=LONG, source_attempt=INT, run_date=DATE
)

SCRAPED_ROWS = build_schema(
    row_id=LONG, run_date=DATE, attempt=INT, **dict.fromkeys(LISTING.names, TEXT)
)

SEARCH_REQUESTS = build_schema(
    request_id=LONG,
    run_date=DATE,
    location_identifier=TEXT,
    property_types=TEXT,
    max_days_since_added=TEXT,
    keywords=TEXT,
    test_run=BOOLEAN,
)

SEARCH_PAGES = build_schema(
    search_page_id=LONG,
    request_id=LONG,
    start_index=INT,
    fetched_at=TIMESTAMP,
    html=TEXT,
)

LISTING_PAGES = build_schema(
    page_id=LONG, request_id=LONG, url=TEXT, fetched_at=TIMESTAMP, html=TEXT
)

POSTCODE_LOOKUP = build_schema(
    postcode=TEXT,
    in_use=TEXT,
    borough=TEXT,
    travel_zone=TEXT,
    postcode_area=TEXT,
    outcode=TEXT,
)

POSTCODE_CSV = build_schema(line_no=LONG, csv_line=TEXT)

REJECTED_REQUESTS = build_schema(SEARCH_REQUESTS, reason=TEXT)

QUARANTINED_PAGES = build_schema(
    LISTING_PAGES, status=TEXT, bad_columns=TEXT, ingest_date=DATE, run_date=DATE
)

QUARANTINED_ROWS = build_schema(SCRAPED_ROWS, bad_columns=TEXT)

TYPED_ROWS = build_schema(
    build_schema(row_id=LONG, run_date=DATE, attempt=INT), LISTING
)

PRICE_TO_FEATURES = build_schema(
    id=LONG,
    borough=TEXT,
    date_listed=DATE,
    price=LONG,
    price_per_bedroom=LONG,
    tenure_type=TEXT,
    property_type=TEXT,
    estate_agent=TEXT,
    bedrooms=DOUBLE,
    bathrooms=DOUBLE,
    lease_length_years=DOUBLE,
    size_sqm=DOUBLE,
    service_charge=DOUBLE,
    lease_length_bands=TEXT,
    size_sqm_bands=TEXT,
    service_charge_bands=TEXT,
)

# The persisted mart also records the ingest date of each source row.
STORED_FEATURES = build_schema(PRICE_TO_FEATURES, ingest_date=DATE)

PRICE_TO_STATIONS = build_schema(
    id=LONG,
    date_listed=DATE,
    price=LONG,
    price_per_bedroom=LONG,
    postcode=TEXT,
    borough=TEXT,
    nearest_station=TEXT,
    distance_from_nearest_station=DOUBLE,
    total_distance_from_three_nearest_stations=DOUBLE,
)
