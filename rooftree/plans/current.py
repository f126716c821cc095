"""The current-listings table: one row per property, kept up to date by upserting new files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftree.functions.listings import date_listed
from rooftree.plans.staging import RECENCY_COLUMNS, recency_ordering, get_tie_breakers
from rooftree.schemas import DATE, LISTING, build_schema
from rooftree.sources.keyed import MergeOnReadTable
from rooftree.sources.lake import Lake

_OUTPUT_COLUMNS = ("listing_type", "price", "outcode", "incode", "estate_agent")
# Store every tie-breaker column so existing rows can be ranked against incoming ones.
_STORED_COLUMNS = get_tie_breakers(_OUTPUT_COLUMNS)

_SCHEMA = build_schema(
    StructType([LISTING[name] for name in ("id", *_STORED_COLUMNS)]),
    date_listed=DATE,
    ingest_date=DATE,
    first_seen=DATE,
    last_seen=DATE,
)


def get_current_table(lake: Lake) -> MergeOnReadTable:
    """Return the underlying table, including all columns needed to deduplicate properties."""
    path = lake.path("marts/current_listings")
    return MergeOnReadTable(
        lake.spark, path, _SCHEMA, lake=lake, key="id", combine=_deduplicate_properties
    )


def upsert_current(lake: Lake, listings: DataFrame) -> None:
    """Insert new properties from a batch of daily files and update existing ones.

    Existing and incoming rows are ranked by the same ordering, so a late-arriving row with an older
    date only updates `last_seen`, and merges are idempotent and order-independent. Only the
    incoming rows are shuffled and written.
    """
    seen_dates = dict.fromkeys(["first_seen", "last_seen"], F.col("ingest_date"))
    get_current_table(lake).append(
        listings.withColumns({"date_listed": date_listed(), **seen_dates})
    )


def read_current(lake: Lake) -> DataFrame:
    """Return each property's current listing, with the property's first and last ingest dates."""
    output_cols = ("id", "date_listed", *_OUTPUT_COLUMNS, "first_seen", "last_seen")
    return get_current_table(lake).read().select(*output_cols)


def _deduplicate_properties(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("id").agg(
        recency_ordering(_STORED_COLUMNS).best(*RECENCY_COLUMNS).alias("best"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select("*", "best.*").select(*_SCHEMA.names)
