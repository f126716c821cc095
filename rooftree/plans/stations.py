"""The price-to-stations mart: each property's latest price and its nearest station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions import stations
from rooftree.functions.listings import price_per_bedroom
from rooftree.operators.support import filter_by_min_support
from rooftree.plans.features import MART_KEY
from rooftree.plans.staging import get_latest_matched
from rooftree.schemas import PRICE_TO_STATIONS, STATION_DISTANCES, STATION_NAMES
from rooftree.sources.lake import Lake
from rooftree.sources.updates import append_new_rows, merge_into
from rooftree.workspace import materialize

# Minimum sample size per station; averages over fewer properties are too noisy.
MIN_PROPERTIES = 5

TOTAL_DISTANCE = "total_distance_from_three_nearest_stations"

# Columns the mart needs from a property's latest listing.
SOURCE_COLUMNS = (
    "price",
    "bedrooms",
    "postcode",
    "borough",
    *STATION_NAMES,
    *STATION_DISTANCES,
)

_TRACKED_COLUMNS = ("date_listed", "price", "nearest_station")


def build_station_candidates(latest: DataFrame, *extra_columns: str) -> DataFrame:
    """Project the latest listings to the mart schema plus `extra_columns`, without filtering."""
    derived_columns = {
        "price_per_bedroom": price_per_bedroom(),
        "nearest_station": stations.nearest_station_name(),
        "distance_from_nearest_station": stations.nearest_station_distance(),
        TOTAL_DISTANCE: stations.total_distance(),
    }
    return latest.withColumns(derived_columns).select(
        *PRICE_TO_STATIONS.names, *extra_columns
    )


def build_price_to_stations(
    latest: DataFrame, min_properties: int = MIN_PROPERTIES
) -> DataFrame:
    """Build the mart rows from each property's latest listing.

    A property with a missing distance counts towards its station's minimum but is not returned.
    """
    candidates = materialize(build_station_candidates(latest))
    supported = filter_by_min_support(candidates, "nearest_station", min_properties)
    return supported.where(F.col(TOTAL_DISTANCE).isNotNull())


def build_station_rows(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the mart rows directly from raw listings."""
    return build_price_to_stations(
        get_latest_matched(listings, lookup, *SOURCE_COLUMNS)
    )


def support_by_station(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count properties, and those with all distances, per nearest station; flag minimum support."""
    return (
        build_station_candidates(get_latest_matched(listings, lookup, *SOURCE_COLUMNS))
        .where(F.col("nearest_station").isNotNull())
        .groupBy("nearest_station")
        .agg(
            F.count("*").alias("n_properties"),
            F.count(TOTAL_DISTANCE).alias("n_complete"),
        )
        .withColumn("is_supported", F.col("n_properties") >= MIN_PROPERTIES)
    )


def append_stations(lake: Lake, source_df: DataFrame, *, strict: bool = False) -> None:
    """Append rows whose id and date are not yet in the mart. Superseded rows are kept as history."""
    append_new_rows(lake.stations, source_df, MART_KEY, strict=strict)


def merge_stations(lake: Lake, source_df: DataFrame) -> DataFrame:
    """Sync the mart to `source_df`, one row per property, and return the tracked changes.

    Tracked changes are inserts, deletes, and updates to the date, price or station. Updates to
    other columns are applied but not reported. Deletes are reported with their old values.
    """

    def tracked_values(side: str) -> Column:
        return F.struct(*(f"{side}.{name}" for name in _TRACKED_COLUMNS))

    is_untracked_update = (F.col("action") == "update") & (
        tracked_values("old") == tracked_values("new")
    )
    reported_row = F.coalesce("new", "old")
    return (
        merge_into(lake.stations, source_df, "id")
        .where(~is_untracked_update)
        .select(
            "id",
            "action",
            *(reported_row[name].alias(name) for name in _TRACKED_COLUMNS),
        )
    )
