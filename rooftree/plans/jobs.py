"""Staging and mart jobs over a directory of input tables. Marts are written to a scratch lake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions import stations as nearest
from rooftree.ingest.archive import copy_daily_files, load_history
from rooftree.plans import build, current, features, recovery, staging, stations
from rooftree.plans.station_log import StationLog
from rooftree.schemas import PRICE_TO_FEATURES
from rooftree.sources.inputs import (
    read_listings_and_lookup,
    read_input,
    read_listings,
    read_pages,
)
from rooftree.sources.lake import Lake

# Cutoff dates of the earlier runs when replaying incremental builds. The final run has no cutoff.
EARLIER_RUNS = (date(2024, 3, 31), date(2024, 5, 31))


def stage_postcode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging view of the postcode lookup.

    Downstream models reference this view, which decouples them from how the lookup is stored.
    """
    return build.create_lookup_view(read_input(spark, data_dir, "postcode_lookup"))


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the listings staging view, with postcode, date, price per bedroom and borough.

    Both marts build on it, so they share one definition of a listing's date and borough.
    """
    return build.create_listings_view(
        *read_listings_and_lookup(spark, data_dir)
    ).select(*staging.STAGED_COLUMNS)


def features_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price-to-features mart from scratch.

    It backs the summary and leasehold pages. Whole buildings are excluded, as they distort prices.
    """
    lake = Lake.scratch(spark)
    lake.features.overwrite(
        features.build_feature_rows(*read_listings_and_lookup(spark, data_dir))
    )
    return lake.features.read().select(*PRICE_TO_FEATURES.names)


def stations_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price-to-stations mart from scratch.

    It backs the stations page. Properties are deduplicated, and stations with fewer than five
    properties are excluded.
    """
    lake = Lake.scratch(spark)
    lake.stations.overwrite(
        stations.build_station_rows(*read_listings_and_lookup(spark, data_dir))
    )
    return lake.stations.read()


def features_mart_incremental(
    spark: SparkSession, data_dir: str, earlier_runs: Sequence[date] = EARLIER_RUNS
) -> DataFrame:
    """Build the price-to-features mart incrementally, with each run reading only its new files.

    The history is far larger than a daily batch, so runs only append new (id, date) keys and never
    rewrite existing data.
    """
    lake = Lake.scratch(spark)
    listings, lookup = read_listings_and_lookup(spark, data_dir)
    for batch in staging.split_into_batches(listings, earlier_runs):
        features.append_features(lake, features.build_feature_rows(batch, lookup))
    return lake.features.read().select(*PRICE_TO_FEATURES.names)


def stations_mart_incremental(
    spark: SparkSession, data_dir: str, earlier_runs: Sequence[date] = EARLIER_RUNS
) -> DataFrame:
    """Build the price-to-stations mart incrementally, with each run reading only its new files.

    The latest listings and station counts are stored as state, so the history is never rescanned.
    """
    lake = Lake.scratch(spark)
    listings, lookup = read_listings_and_lookup(spark, data_dir)
    station_log = StationLog(lake, "built_stations")
    for run_no, batch in enumerate(staging.split_into_batches(listings, earlier_runs)):
        station_log.append_batch(batch, lookup, run_no)
    return lake.stations.read()


def model_build(
    spark: SparkSession, data_dir: str, select: Sequence[str] = build.MODELS
) -> DataFrame:
    """Build the selected views and marts twice and summarise each.

    The second build is a no-op, showing that builds are idempotent and a scheduler can retry them.
    """
    lake = Lake.scratch(spark)
    listings, lookup = read_listings_and_lookup(spark, data_dir)
    load_history(lake, listings, lookup)
    for _ in range(2):
        built_models = build.build_lake(lake, lookup, select).built
    return build.summarise_models(lake, built_models)


def daily_run_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, run one daily cycle, and return the feature rows that it appended.

    This covers a normal daily run end to end, from ingesting pages to updating both marts.
    """
    lake = Lake.scratch(spark)
    history, lookup = read_listings_and_lookup(spark, data_dir)
    copy_daily_files(lake, history)
    build.build_lake(lake, lookup)
    new_rows = build.run_daily_cycle(
        lake, read_pages(spark, data_dir, "listing_pages"), lookup
    )
    return new_rows.select(
        *PRICE_TO_FEATURES.names[: PRICE_TO_FEATURES.names.index("bathrooms")]
    )


def features_mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the price-to-features mart from all daily files, and return per-day row counts.

    After an outage, a single pass produces the mart that the missed daily runs would have built.
    """
    lake = Lake.scratch(spark)
    listings, lookup = read_listings_and_lookup(spark, data_dir)
    features.backfill_features(lake, features.build_feature_rows(listings, lookup))
    return features.build_backfill_log(lake, listings, lookup)


def features_mart_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price-to-features mart in monthly batches, compact it, and return per-day stats.

    Late-arriving listings add a small file to old partitions on every run, and each extra file
    slows down dashboard queries.
    """
    lake = Lake.scratch(spark)
    listings, lookup = read_listings_and_lookup(spark, data_dir)
    for batch in staging.split_into_monthly_batches(listings):
        features.append_features(lake, features.build_feature_rows(batch, lookup))
    counts_before = lake.features.file_counts().withColumnRenamed(
        "n_files", "n_files_before"
    )
    lake.features.compact()
    counts_after = lake.features.file_counts().withColumnRenamed(
        "n_files", "n_files_after"
    )

    df = lake.features.read()
    for file_counts in (counts_before, counts_after):
        df = df.unionByName(file_counts, allowMissingColumns=True)
    return df.groupBy("date_listed").agg(
        F.count("id").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.sum("price").alias("price_sum"),
        *(F.max(name).alias(name) for name in ("n_files_before", "n_files_after")),
    )


def frozen_mart_recovery(
    spark: SparkSession, data_dir: str, earlier_runs: Sequence[date] = EARLIER_RUNS
) -> DataFrame:
    """Run strict appends until a null date blocks them, then quarantine undated rows and backfill.

    A blocked mart fails silently: every run succeeds but appends nothing.
    """
    lake = Lake.scratch(spark)
    features_df = features.build_feature_rows(
        *read_listings_and_lookup(spark, data_dir)
    )
    runs = [
        recovery.append_strict(
            lake, staging.filter_by_ingest_date(features_df, None, run_date)
        )
        for run_date in sorted(earlier_runs)
    ]
    recovery.quarantine_undated_rows(lake)
    runs.append(recovery.append_strict(lake, features_df))

    run_no = F.array_position(
        F.lit([run.load_id for run in runs]), F.col("load_id")
    ).cast("int")
    output_cols = ("id", "borough", "date_listed", "price", run_no.alias("run_no"))
    mart_df = lake.features.with_loads().select(
        *output_cols, F.lit(False).alias("is_set_aside")
    )
    return mart_df.union(lake.undated_features.read().select(*output_cols, F.lit(True)))


def latest_listing_per_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged history to each property's most recent listing.

    Every price cut adds a listing, so slow-selling properties would otherwise be overrepresented.
    """
    return staging.get_latest_with_aggregates(
        staging.enrich_with_location(*read_listings_and_lookup(spark, data_dir)),
        "listing_type",
        "price",
        "postcode",
        "borough",
        "estate_agent",
        n_rows=F.sum("n_matches"),
    )


def nearest_station_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the station the mart selects for each listing with the minimum-distance station.

    They differ on ties and null distances, which explains unexpected results on the stations page.
    """
    return read_listings(spark, data_dir).select(
        "id",
        "ingest_date",
        nearest.nearest_station_number().alias("chosen_no"),
        nearest.nearest_station_name().alias("chosen_station"),
        nearest.nearest_station_distance().alias("chosen_distance"),
        nearest.min_distance_station_number().alias("closest_no"),
        nearest.total_distance().alias("total_distance"),
    )


def station_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the properties per station and flag whether the mart includes the station.

    This shows why a station is missing from the dashboard and how close it is to the threshold.
    """
    return stations.support_by_station(*read_listings_and_lookup(spark, data_dir))


def current_listings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily files into the current-listings table in monthly batches.

    Consumers can then look up a property's current price without scanning its history.
    """
    lake = Lake.scratch(spark)
    for batch in staging.split_into_monthly_batches(read_listings(spark, data_dir)):
        current.upsert_current(lake, batch)
    return current.read_current(lake)


def stations_mart_merge(
    spark: SparkSession, data_dir: str, outdated_since: date = date(2024, 4, 30)
) -> DataFrame:
    """Merge a fresh build into a stale price-to-stations mart, and return the changes.

    Unlike an append, a merge also deletes rows that are absent from the fresh build.
    """
    lake = Lake.scratch(spark)
    listings, lookup = read_listings_and_lookup(spark, data_dir)
    listings_at_cutoff = staging.filter_by_ingest_date(listings, None, outdated_since)
    lake.stations.overwrite(stations.build_station_rows(listings_at_cutoff, lookup))
    return stations.merge_stations(lake, stations.build_station_rows(listings, lookup))
