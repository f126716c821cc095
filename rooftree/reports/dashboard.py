"""Dashboard page metrics, computed from the features and stations marts."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.listings import is_leasehold
from rooftree.plans.serving import FEATURES_MART, STATIONS_MART
from rooftree.plans.stations import TOTAL_DISTANCE
from rooftree.sources.catalog import table_name
from rooftree.sources.lake import Lake


@dataclass(frozen=True)
class DashboardFilter:
    """Filters shared by all pages: an inclusive listing date range and a set of boroughs.

    An unset filter matches all rows. On a stored mart, the date range enables partition pruning.
    """

    date_from: date | None = None
    date_to: date | None = None
    boroughs: Collection[str] | None = None

    def narrow(self, listings: DataFrame) -> DataFrame:
        """Filter raw listings by date, comparing ISO date strings to allow predicate pushdown."""
        if self.date_from is not None:
            listings = listings.where(
                F.col("listing_date") >= self.date_from.isoformat()
            )
        if self.date_to is not None:
            listings = listings.where(F.col("listing_date") <= self.date_to.isoformat())
        return listings

    def apply(self, mart: DataFrame) -> DataFrame:
        """Filter a mart by date range and borough."""
        if self.date_from is not None:
            mart = mart.where(F.col("date_listed") >= self.date_from)
        if self.date_to is not None:
            mart = mart.where(F.col("date_listed") <= self.date_to)
        if self.boroughs is not None:
            mart = mart.where(F.col("borough").isin(list(self.boroughs)))
        return mart


NO_FILTER = DashboardFilter()


def mean_prices() -> list[Column]:
    """Return the mean price and mean price per bedroom aggregates used by most charts."""
    return [
        F.avg("price").alias("avg_price"),
        F.avg("price_per_bedroom").alias("avg_price_per_bedroom"),
    ]


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a rollup of empty input still returns a grand total.

    Aggregates that ignore nulls are unaffected.
    """
    return df.unionByName(
        df.sparkSession.sql("SELECT 1").select(), allowMissingColumns=True
    )


def summary_page(
    features: DataFrame, selection: DashboardFilter = NO_FILTER
) -> DataFrame:
    """Roll up counts and prices by borough and property type, by borough, and overall."""
    level = F.lit(["type", "borough", "all"])[
        F.grouping("borough") + F.grouping("property_type")
    ]
    metrics = {
        "n_listings": F.count("id"),
        "n_properties": F.count_distinct("id"),
        "avg_price": F.avg("price"),
        "min_price": F.min("price"),
        "max_price": F.max("price"),
        "avg_price_per_bedroom": F.avg("price_per_bedroom"),
    }
    return (
        append_null_row(selection.apply(features))
        .rollup("borough", "property_type")
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .where("n_listings > 0 OR level = 'all'")
        .select("level", "borough", "property_type", *metrics)
    )


def stations_page(
    stations: DataFrame, selection: DashboardFilter = NO_FILTER
) -> DataFrame:
    """Aggregate prices and walking distances by nearest station."""
    return (
        selection.apply(stations)
        .groupBy("nearest_station")
        .agg(
            F.count("*").alias("n_properties"),
            *mean_prices(),
            F.avg("distance_from_nearest_station").alias("avg_distance"),
            F.avg(TOTAL_DISTANCE).alias("avg_total_distance"),
        )
    )


def leasehold_page(
    features: DataFrame, selection: DashboardFilter = NO_FILTER
) -> DataFrame:
    """Leasehold prices per band of lease length and per band of service charge."""
    band_cols = [
        F.col("lease_length_bands").alias("lease_length_years"),
        F.col("service_charge_bands").alias("service_charge"),
    ]
    return (
        selection.apply(features)
        .where(is_leasehold())
        .unpivot(["price", "price_per_bedroom"], band_cols, "feature", "band")
        .groupBy("feature", "band")
        .agg(F.count("*").alias("n_listings"), *mean_prices())
    )


def daily_prices(
    features: DataFrame, selection: DashboardFilter = NO_FILTER
) -> DataFrame:
    """Aggregate counts and prices by borough and listing date."""
    return (
        selection.apply(features)
        .groupBy("borough", "date_listed")
        .agg(F.count("*").alias("n_listings"), *mean_prices())
    )


def build_overview(lake: Lake, selection: DashboardFilter = NO_FILTER) -> DataFrame:
    """Compute row count and mean price by `page` and `item` for each page's main chart.

    The marts are read through the catalog, so partitions outside the date range are pruned before
    file listing.
    """
    features, stations = (
        selection.apply(lake.spark.table(table_name(lake, mart)))
        for mart in (FEATURES_MART, STATIONS_MART)
    )

    def select_chart_data(page: str, df: DataFrame, item_col: str) -> DataFrame:
        return df.select(
            F.lit(page).alias("page"), F.col(item_col).alias("item"), "price"
        )

    return (
        select_chart_data("summary", features, "property_type")
        .union(
            select_chart_data(
                "leasehold", features.where(is_leasehold()), "lease_length_bands"
            )
        )
        .union(select_chart_data("stations", stations, "nearest_station"))
        .groupBy("page", "item")
        .agg(F.count("*").alias("n_rows"), F.avg("price").alias("avg_price"))
    )
