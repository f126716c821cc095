"""Orchestration of the staging view and mart builds, and of the daily ingest-and-build cycle."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.concurrency import run_concurrently
from rooftree.ingest.daily import land_new_pages
from rooftree.plans import features, serving, staging, stations
from rooftree.plans.manifest import get_backlog, compute_lookup_version
from rooftree.plans.serving import (
    FEATURES_MART,
    LISTINGS_VIEW,
    LOOKUP_VIEW,
    STATIONS_MART,
)
from rooftree.plans.station_log import StationLog
from rooftree.sources.catalog import table_name
from rooftree.sources.lake import Lake
from rooftree.sources.loads import FULL_LOAD

MODELS = (LOOKUP_VIEW, LISTINGS_VIEW, FEATURES_MART, STATIONS_MART)


@dataclass(frozen=True)
class BuildResult:
    """The models that were built, in order, and the features mart's load id, if any."""

    built: tuple[str, ...]
    features_load: str | None


def create_lookup_view(lookup: DataFrame) -> DataFrame:
    """Register the staged lookup as a temporary view and return it."""
    return _register_temp_view(staging.build_staged_lookup(lookup), LOOKUP_VIEW)


def create_listings_view(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Register the staged listings as a temporary view and return it.

    The view ends with three extra raw columns, which the marts need for deduplication.
    """
    columns = (*staging.STAGED_COLUMNS, "incode", "listing_date", "ingest_date")
    return _register_temp_view(
        staging.build_staged_listings(listings, lookup).select(*columns), LISTINGS_VIEW
    )


def build_models(
    lake: Lake,
    listings: DataFrame,
    lookup: DataFrame,
    select: Collection[str] = MODELS,
    *,
    full_refresh: bool = False,
    strict: bool = False,
) -> BuildResult:
    """Build the selected models in dependency order from all of the given `listings`.

    A missing mart is created. An existing one has rows with new (id, date) keys appended, unless
    `full_refresh` overwrites it. `strict` uses SQL `NOT IN` semantics, under which a single stored
    row with a null date blocks all appends.
    """
    lookup_view = create_lookup_view(lookup)
    staged = (
        create_listings_view(listings, lookup_view)
        if _requires_listings(select)
        else None
    )

    def build_features() -> str:
        return _load_features_mart(
            lake, features.build_price_to_features(staged), full_refresh, strict
        )

    def build_stations() -> None:
        latest = staging.get_latest_per_property(staged, *stations.SOURCE_COLUMNS)
        _load_stations_mart(
            lake, stations.build_price_to_stations(latest), full_refresh, strict
        )

    return _build(lake, select, build_features, build_stations)


def build_lake(
    lake: Lake,
    lookup: DataFrame,
    select: Collection[str] = MODELS,
    *,
    full_refresh: bool = False,
) -> BuildResult:
    """Build the marts incrementally, with the same result as `build_models` over all daily files.

    A normal build reads only the days landed since the previous build, if any. The history is
    reprocessed only if the lookup changes or an already processed day is replaced.
    The staging views are served from the catalog once the lake has a published lookup.
    """
    lookup_version = compute_lookup_version(lookup)
    if lake.lookup.exists():
        serving.create_staging_views(lake)

    def build_features() -> str | None:
        backlog = get_backlog(lake, lake.features, lookup_version)
        if full_refresh or backlog.needs_history:
            features_df = features.build_feature_rows(lake.listings.read(), lookup)
            load_id = _load_features_mart(lake, features_df, full_refresh)
        elif backlog.days:
            features_df = features.build_feature_rows(
                lake.listings.read_days(backlog.days), lookup
            )
            load_id = features.append_features(lake, features_df)
        else:
            return None
        backlog.mark_built()
        return load_id

    def build_stations() -> None:
        backlog = get_backlog(lake, lake.stations, lookup_version)
        station_log = StationLog(lake, "built_stations")
        if full_refresh or backlog.needs_history:
            backlog.mark_unsettled()
            _load_stations_mart(
                lake, station_log.restart(lake.listings.read(), lookup), full_refresh
            )
        elif backlog.days:
            station_log.append_batch(
                lake.listings.read_days(backlog.days), lookup, backlog.build_no
            )
        else:
            return
        backlog.mark_built()

    return _build(lake, select, build_features, build_stations)


def summarise_models(lake: Lake, models: Collection[str] = MODELS) -> DataFrame:
    """Return each served model's row count and, if it has a `price` column, the sum of prices."""

    def summarise_model(model: str) -> DataFrame:
        df = lake.spark.table(table_name(lake, model))
        price = F.col("price") if "price" in df.columns else F.lit(None).cast("bigint")
        return df.select(
            F.lit(model).alias("model"),
            F.count("*").alias("n_rows"),
            F.sum(price).alias("price_sum"),
        )

    return reduce(DataFrame.unionByName, map(summarise_model, models))


def run_daily_cycle(
    lake: Lake, listing_pages: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Land new listing pages, append new rows to both marts, and return the new feature rows.

    Every step is idempotent, so an interrupted cycle can be rerun from the start.
    """
    land_new_pages(lake, listing_pages)
    return lake.features.read_load(build_lake(lake, lookup).features_load)


def _requires_listings(select: Collection[str]) -> bool:
    return not set(select) <= {LOOKUP_VIEW}


def _build(
    lake: Lake,
    select: Collection[str],
    build_features: Callable,
    build_stations: Callable,
) -> BuildResult:
    if unknown := set(select) - set(MODELS):
        raise ValueError(f"unknown models {sorted(unknown)}; choose from {MODELS}")

    def build_and_serve(build: Callable, serve: Callable[[Lake], None]) -> str | None:
        load_id = build()
        serve(lake)
        return load_id

    steps = {
        FEATURES_MART: lambda: build_and_serve(build_features, serving.serve_features),
        STATIONS_MART: lambda: build_and_serve(build_stations, serving.serve_stations),
    }
    views = (
        (LOOKUP_VIEW, LISTINGS_VIEW) if _requires_listings(select) else (LOOKUP_VIEW,)
    )
    marts = [name for name in steps if name in select]
    load_ids = dict(
        zip(marts, run_concurrently(lake.spark, *(steps[name] for name in marts)))
    )
    return BuildResult((*views, *marts), load_ids.get(FEATURES_MART))


def _load_features_mart(
    lake: Lake, df: DataFrame, full_refresh: bool, strict: bool = False
) -> str:
    if full_refresh:
        lake.features.overwrite(df)
        return FULL_LOAD
    return features.append_features(
        lake, features.filter_to_files_with_new_keys(lake, df), strict=strict
    )


def _load_stations_mart(
    lake: Lake, df: DataFrame, full_refresh: bool, strict: bool = False
) -> None:
    if full_refresh:
        lake.stations.overwrite(df)
    else:
        stations.append_stations(lake, df, strict=strict)


def _register_temp_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
