"""Streaming updates from landed listings to the features mart, stations mart and weekly aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.listings import LATE_DAYS
from rooftree.plans import features, serving, staging
from rooftree.plans.station_log import StationLog
from rooftree.schemas import DATE, DOUBLE, LONG, TEXT, build_schema
from rooftree.sources.lake import Lake
from rooftree.sources.tables import build_date_filter
from rooftree.streaming.files import ListingStream, Step, follow_listings

_WEEKLY_COUNTS_SCHEMA = build_schema(
    borough=TEXT, week_start=DATE, n_listings=LONG, n_late=LONG
)
_WEEKLY_PRICES_SCHEMA = build_schema(
    _WEEKLY_COUNTS_SCHEMA, avg_price=DOUBLE, min_price=LONG, max_price=LONG
)
_WEEKLY_PARTIALS_SCHEMA = build_schema(
    _WEEKLY_COUNTS_SCHEMA,
    total=DOUBLE,
    min_price=LONG,
    max_price=LONG,
    ingest_date=DATE,
    batch_no=LONG,
)


def follow_features(lake: Lake, days: ListingStream, lookup: DataFrame) -> DataFrame:
    """Append to the features mart from a stream of complete days, oldest first; return the mart.

    Each id and date keeps the rows from its earliest ingest day, however many days a step covers.
    """

    def append_batch(step: Step) -> None:
        features.backfill_features(
            lake, features.build_feature_rows(step.listings, lookup)
        )

    follow_listings(lake, serving.FEATURES_MART, days, append_batch)
    serving.serve_features(lake)
    return lake.features.read()


def follow_stations(
    lake: Lake, listings: ListingStream, lookup: DataFrame
) -> DataFrame:
    """Merge listings in any order into the stations mart, one row per property; return the mart.

    When a station reaches the minimum count, its earlier properties are backfilled. When it falls
    below the minimum, they are deleted.
    """
    return _stream_station_changes(lake, listings, lookup, StationLog.merge_batch)


def follow_station_history(
    lake: Lake, listings: ListingStream, lookup: DataFrame
) -> DataFrame:
    """Append to the stations mart as if a build ran after each batch; return the mart."""
    return _stream_station_changes(lake, listings, lookup, StationLog.append_batch)


def follow_weekly_prices(
    lake: Lake, listings: ListingStream, lookup: DataFrame
) -> DataFrame:
    """Aggregate counts and prices by borough and week from listings in any order; return the table.

    Rows ingested more than two weeks after their listing date are counted separately and excluded
    from the price statistics. Lateness depends only on the row, not on processing time. State holds
    partial aggregates per daily file, so re-ingesting a day replaces its partial aggregates.
    """
    partials_table = lake.table("state/weekly_parts", _WEEKLY_PARTIALS_SCHEMA)
    weekly_table = lake.table("marts/weekly_borough_prices", _WEEKLY_PRICES_SCHEMA)

    def process_batch(step: Step) -> None:
        new_partials = _aggregate_weekly_partials(step.listings, lookup).withColumn(
            "batch_no", F.lit(step.batch_no)
        )
        is_replayed = F.col("batch_no") == step.batch_no
        is_outdated = (
            is_replayed
            if step.days is None
            else build_date_filter("ingest_date", step.days)
        )
        partials_table.overwrite(
            partials_table.read().where(~is_outdated).unionByName(new_partials)
        )
        weekly_table.overwrite(_merge_weekly_partials(partials_table.read()))

    follow_listings(lake, "weekly_borough_prices", listings, process_batch)
    return weekly_table.read()


def _stream_station_changes(
    lake: Lake, listings: ListingStream, lookup: DataFrame, apply_batch: Callable
) -> DataFrame:
    log = StationLog(lake, "followed_stations")

    def process_batch(step: Step) -> None:
        apply_batch(log, step.listings, lookup, step.batch_no)

    follow_listings(
        lake, serving.STATIONS_MART, listings, process_batch, one_step_per_batch=True
    )
    serving.serve_stations(lake)
    return lake.stations.read()


def _aggregate_weekly_partials(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    is_late = F.datediff("ingest_date", "date_listed") > LATE_DAYS
    price = F.when(~is_late, F.col("price"))
    week_start = F.date_sub("date_listed", F.weekday("date_listed")).alias("week_start")
    return (
        staging.build_staged_listings(listings, lookup)
        .dropna(subset=["borough", "date_listed"])
        .groupBy("borough", week_start, "ingest_date")
        .agg(
            F.count(price).alias("n_listings"),
            F.count_if(is_late).alias("n_late"),
            F.sum(price.cast("double")).alias("total"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
        )
    )


def _merge_weekly_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("borough", "week_start").agg(
        F.sum("n_listings").alias("n_listings"),
        F.sum("n_late").alias("n_late"),
        F.try_divide(F.sum("total"), F.sum("n_listings")).alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
