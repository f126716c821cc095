"""Staging: enrich raw listings with their borough and select each property's latest listing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.listings import date_listed, postcode, price_per_bedroom
from rooftree.operators.joins import clear_partitioning
from rooftree.operators.ranking import RowOrdering, deduplicate_by_key
from rooftree.schemas import LISTING
from rooftree.sources.tables import get_distinct_dates

RECENCY_COLUMNS = ("date_listed", "ingest_date")

LOOKUP_COLUMNS = ("postcode", "borough", "travel_zone", "outcode")

STAGED_COLUMNS = (
    "id",
    "property_link",
    "address",
    "outcode",
    "postcode",
    "price",
    "price_per_bedroom",
    "listing_type",
    "date_listed",
    *LISTING.names[LISTING.names.index("property_type") :],
    "borough",
)


def build_staged_lookup(lookup: DataFrame) -> DataFrame:
    """Select the lookup columns used in staging. No rows are dropped or changed."""
    return lookup.select(*LOOKUP_COLUMNS)


def build_staged_listings(
    listings: DataFrame, lookup: DataFrame, *, keep_unmatched: bool = False
) -> DataFrame:
    """Add `postcode`, `date_listed`, `price_per_bedroom` and the lookup's `borough` to listings.

    The postcode must match exactly. Unmatched listings are dropped, or kept with a null borough
    if `keep_unmatched` is set. Duplicate postcodes in the lookup produce duplicate listings.

    The join has no hint: Spark broadcasts the lookup while its files are below the broadcast
    threshold, and otherwise shuffles both sides and splits skewed postcode partitions.
    """
    derived_columns = {
        "postcode": postcode(),
        "date_listed": date_listed(),
        "price_per_bedroom": price_per_bedroom(),
    }
    join_type = "left" if keep_unmatched else "inner"
    return listings.withColumns(derived_columns).join(
        lookup.select("postcode", "borough"), "postcode", join_type
    )


def enrich_with_location(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each matched listing once, with `postcode`, `date_listed`, `borough`, `travel_zone`.

    A postcode with several lookup rows gets the minimum borough and minimum zone, and `n_matches`
    counts those rows. Jobs that keep one row per property start here, since they would otherwise
    have to undo the join fan-out of `build_staged_listings`.
    """
    locations = lookup.groupBy("postcode").agg(
        F.min("borough").alias("borough"),
        F.min("travel_zone").alias("travel_zone"),
        F.count("*").alias("n_matches"),
    )
    derived_columns = {"postcode": postcode(), "date_listed": date_listed()}
    return listings.withColumns(derived_columns).join(
        clear_partitioning(locations), "postcode"
    )


def get_tie_breakers(columns: Sequence[str]) -> list[str]:
    """Return the listing columns that break recency ties when selecting `columns`.

    Ties go to the smallest row, compared column by column. Columns after the last selected one
    cannot affect the result, so they are neither read nor shuffled. The postcode is always
    included because all lookup values depend on it.
    """
    last_index = max(
        LISTING.names.index(name)
        for name in (*columns, "incode")
        if name in LISTING.names
    )
    return LISTING.names[1 : last_index + 1]


def recency_ordering(columns: Sequence[str]) -> RowOrdering:
    """Return the ordering that ranks a property's rows when selecting `columns`.

    Rows are ranked by `date_listed` descending with nulls last, then by `ingest_date` descending.
    The result is independent of input row order.
    """
    return RowOrdering(RECENCY_COLUMNS, get_tie_breakers(columns))


def get_latest_per_property(listings: DataFrame, *columns: str) -> DataFrame:
    """Return the dates and `columns` of the latest row for each `id`."""
    return deduplicate_by_key(listings, ["id"], recency_ordering(columns)).select(
        "id", *RECENCY_COLUMNS, *columns
    )


def get_latest_with_aggregates(
    listings: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Compute the `get_latest_per_property` result and per-id `aggregates` in one aggregation."""
    output_columns = (*RECENCY_COLUMNS, *columns)
    latest_row = recency_ordering(columns).best(*output_columns)
    return (
        listings.groupBy("id")
        .agg(
            latest_row.alias("best"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select("id", *(f"best.{name}" for name in output_columns), *aggregates)
    )


def get_latest_landed(listings: DataFrame, *columns: str) -> DataFrame:
    """Return each property's latest raw row, whether or not its postcode is in the lookup."""
    return get_latest_per_property(
        listings.withColumn("date_listed", date_listed()), *columns
    )


def get_latest_matched(
    listings: DataFrame, lookup: DataFrame, *columns: str
) -> DataFrame:
    """Return each property's latest row among those whose postcode is in the lookup."""
    return get_latest_per_property(enrich_with_location(listings, lookup), *columns)


def filter_by_ingest_date(
    listings: DataFrame, after: date | None, through: date | None
) -> DataFrame:
    """Keep rows where `after < ingest_date <= through`. Either bound may be None."""
    if after is not None:
        listings = listings.where(F.col("ingest_date") > after)
    if through is not None:
        listings = listings.where(F.col("ingest_date") <= through)
    return listings


def split_into_batches(
    listings: DataFrame, cutoff_dates: Sequence[date]
) -> list[DataFrame]:
    """Split listings by ingest date into batches ending on each cutoff, plus one for the rest."""
    bounds = [None, *sorted(cutoff_dates), None]
    return [
        filter_by_ingest_date(listings, after, through)
        for after, through in pairwise(bounds)
    ]


def split_into_monthly_batches(listings: DataFrame) -> list[DataFrame]:
    """Split listings into batches by calendar month of ingestion, oldest first."""
    month_ends = get_distinct_dates(
        listings.select(F.last_day("ingest_date").alias("end")), "end"
    )
    return split_into_batches(listings, sorted(month_ends)[:-1])
