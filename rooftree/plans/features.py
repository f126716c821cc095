"""The price-to-features mart: each listing's price and the features that may explain it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.bands import Bands
from rooftree.operators.increments import keep_first_arrivals, filter_new_rows
from rooftree.plans.staging import build_staged_listings
from rooftree.schemas import STORED_FEATURES
from rooftree.sources.lake import Lake
from rooftree.sources.tables import get_distinct_dates, build_date_filter
from rooftree.sources.updates import append_new_rows, find_new_rows

# A listing is loaded once per listing date. A price cut changes that date and so adds a row.
MART_KEY = ("id", "date_listed")

# Listings this large, or of this type, are whole buildings and would distort prices per home.
BEDROOM_LIMIT = 12
WHOLE_BUILDING = "Block of Apartments"

# The dashboard's bands, in years, square metres and pounds per year respectively.
LEASE_BANDS = Bands(width=20, limit=240, overflow="240+")
SIZE_BANDS = Bands(width=20, limit=320)
SERVICE_CHARGE_BANDS = Bands(width=1000, limit=12000, overflow="12000+", zero="0")


def has_single_home_bedrooms() -> Column:
    """Return whether the bedroom count indicates a single home; null if the count is null."""
    return F.col("bedrooms") < BEDROOM_LIMIT


def has_single_home_type() -> Column:
    """Return whether the property type indicates a single home; null if the type is null."""
    return F.col("property_type") != WHOLE_BUILDING


def build_price_to_features(staged: DataFrame) -> DataFrame:
    """Build the mart's rows from staged listings, without deduplicating."""
    bands = {
        "lease_length_bands": LEASE_BANDS.label(F.col("lease_length_years")),
        "size_sqm_bands": SIZE_BANDS.label(F.col("size_sqm")),
        "service_charge_bands": SERVICE_CHARGE_BANDS.label(F.col("service_charge")),
    }
    single_homes = staged.where(has_single_home_bedrooms() & has_single_home_type())
    return single_homes.withColumns(bands).select(*STORED_FEATURES.names)


def build_feature_rows(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the mart's rows directly from raw listings."""
    return build_price_to_features(build_staged_listings(listings, lookup))


def filter_to_files_with_new_keys(lake: Lake, features_df: DataFrame) -> DataFrame:
    """Keep the rows from daily files that contain an (id, date) key not yet in the mart.

    Only keys are shuffled to find these files, so a build can be given the full history. This lets
    it detect re-ingested days and listings that only match after a lookup update.
    """
    if not lake.features.exists():
        return features_df
    new_rows = filter_new_rows(features_df, lake.features.read(), MART_KEY)
    return features_df.where(
        build_date_filter("ingest_date", get_distinct_dates(new_rows, "ingest_date"))
    )


def append_features(lake: Lake, features_df: DataFrame, *, strict: bool = False) -> str:
    """Append the rows whose (id, date) key is not yet in the mart, and return the load id."""
    return lake.features.append(
        find_new_rows(lake.features, features_df, MART_KEY, strict=strict)
    )


def backfill_features(lake: Lake, features_df: DataFrame) -> None:
    """Backfill multiple days in a single pass, with the same result as one run per day.

    Each (id, date) key keeps the rows from its earliest ingest date, so later corrections to the
    same listing are skipped, just as they would be in daily runs.
    """
    append_new_rows(
        lake.features,
        keep_first_arrivals(features_df, MART_KEY, "ingest_date"),
        MART_KEY,
    )


def build_backfill_log(lake: Lake, listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the candidate, appended and cumulative mart row counts for each daily file.

    The log is derived from the mart itself, so it is unaffected by interruptions to the backfill.
    """

    def count_by_ingest_date(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("ingest_date").agg(F.count("*").alias(count_col))

    return (
        listings.select("ingest_date")
        .distinct()
        .join(
            count_by_ingest_date(build_feature_rows(listings, lookup), "n_offered"),
            "ingest_date",
            "left",
        )
        .join(
            count_by_ingest_date(lake.features.read(), "n_appended"),
            "ingest_date",
            "full",
        )
        .fillna(0)
        .withColumn(
            "mart_rows", F.sum("n_appended").over(Window.orderBy("ingest_date"))
        )
    )
