"""Update the stations mart incrementally from new files, without reprocessing the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftree.operators.changelog import get_current_rows, compute_changelog_entries
from rooftree.operators.joins import broadcast_if_small
from rooftree.operators.ranking import deduplicate_by_key
from rooftree.plans import staging, stations
from rooftree.schemas import (
    DATE,
    INT,
    LONG,
    PRICE_TO_STATIONS,
    RAW_LISTINGS,
    TEXT,
    build_schema,
)
from rooftree.sources.lake import Lake
from rooftree.sources.tables import get_distinct_dates, build_date_filter
from rooftree.workspace import materialize

BATCHES_PER_COMPACTION = 30

_RECENCY_ORDERING = staging.recency_ordering(stations.SOURCE_COLUMNS)
_LOGGED_ROW_SCHEMA = build_schema(
    StructType(
        [RAW_LISTINGS[name] for name in ("id", "ingest_date", *_RECENCY_ORDERING.least)]
    ),
    date_listed=DATE,
    postcode=TEXT,
    borough=TEXT,
)
_ENTRIES_SCHEMA = build_schema(_LOGGED_ROW_SCHEMA, weight=INT, batch_no=LONG)
_COUNTS_SCHEMA = build_schema(nearest_station=TEXT, weight=LONG, batch_no=LONG)


class StationLog:
    """Tracks each property's latest listing, in the mart or not, and property counts per station.

    Both are stored as changelogs partitioned by batch number, and are compacted to one row per
    property and per station every `BATCHES_PER_COMPACTION` batches. Batch numbers must increase;
    an interrupted batch is retried with the same number. Listings keep the borough that the
    lookup assigned when they were processed.
    """

    def __init__(self, lake: Lake, name: str) -> None:
        self._lake = lake
        self.entries = lake.table(
            f"state/{name}/listings", _ENTRIES_SCHEMA, "batch_no", rebalance=False
        )
        self._counts = lake.table(
            f"state/{name}/counts", _COUNTS_SCHEMA, "batch_no", rebalance=False
        )

    def restart(self, listings: DataFrame, lookup: DataFrame) -> DataFrame:
        """Rebuild the state from the full history as batch 0 and return the resulting mart rows."""
        latest = deduplicate_by_key(
            _prepare_batch(listings, lookup), ["id"], _RECENCY_ORDERING
        )
        self._start_from(latest, 0)
        return self._judged(self.entries.read(), self._support(0), 0).where("is_shown")

    def append_batch(
        self, listings: DataFrame, lookup: DataFrame, batch_no: int
    ) -> None:
        """Append the batch's latest listings and backfill stations that newly reach the minimum."""
        batch_entries = self._record(listings, lookup, batch_no)
        support = self._support(batch_no)
        is_newly_supported = F.col("is_shown") & ~F.col("was_shown")
        candidates = (
            batch_entries
            if support.where(is_newly_supported).isEmpty()
            else self.entries.read()
        )
        changes = self._judged(candidates, support, batch_no).where("is_shown")
        changes = changes.where(F.col("is_new") | is_newly_supported)
        stations.append_stations(
            self._lake, get_current_rows(changes, PRICE_TO_STATIONS.names)
        )

    def merge_batch(
        self, listings: DataFrame, lookup: DataFrame, batch_no: int
    ) -> None:
        """Keep one row per property by rebuilding the date partitions that the batch affects.

        These are the listing dates of the batch's entries, and of all entries for any station that
        crosses the minimum property count in either direction.
        """
        batch_entries = self._record(listings, lookup, batch_no)
        support = self._support(batch_no)
        crossed_threshold = F.col("is_shown") != F.col("was_shown")
        all_entries = self._judged(self.entries.read(), support, batch_no)
        changes = self._judged(batch_entries, support, batch_no)
        if not support.where(crossed_threshold).isEmpty():
            changes = all_entries.where(F.col("is_new") | crossed_threshold)
        affected_dates = get_distinct_dates(changes, "date_listed")
        supported = all_entries.where(
            F.col("is_shown") & build_date_filter("date_listed", affected_dates)
        )
        mart_rows = materialize(get_current_rows(supported, PRICE_TO_STATIONS.names))
        self._lake.stations.replace_days(mart_rows, affected_dates)

    def _record(
        self, listings: DataFrame, lookup: DataFrame, batch_no: int
    ) -> DataFrame:
        """Write the batch's changelog entries and return them."""
        # Retries are idempotent: a batch reads the same prior state and overwrites its own entries.
        is_prior_batch = F.col("batch_no") < batch_no
        if batch_no and batch_no % BATCHES_PER_COMPACTION == 0:
            latest = get_current_rows(
                self.entries.read().where(is_prior_batch), _LOGGED_ROW_SCHEMA.names
            )
            self._start_from(latest, batch_no - 1)
        prior_entries = self.entries.read().where(is_prior_batch)
        if self.entries.exists():
            affected_ids = broadcast_if_small(listings.select("id").distinct())
            prior_entries = prior_entries.join(affected_ids, "id", "left_semi")
        entries = compute_changelog_entries(
            prior_entries, _prepare_batch(listings, lookup), "id", _RECENCY_ORDERING
        )
        self.entries.replace_partitions(entries.withColumn("batch_no", F.lit(batch_no)))
        batch_entries = self.entries.read().where(F.col("batch_no") == batch_no)
        self._counts.replace_partitions(_count_by_station(batch_entries))
        return batch_entries

    def _start_from(self, latest: DataFrame, batch_no: int) -> None:
        entries = latest.withColumns({"weight": F.lit(1), "batch_no": F.lit(batch_no)})
        self.entries.overwrite(entries)
        self._counts.overwrite(_count_by_station(self.entries.read()))

    def _support(self, batch_no: int) -> DataFrame:
        """Flag stations that meet the minimum before (`was_shown`) and after (`is_shown`) a batch."""
        n_before = F.sum(
            F.when(F.col("batch_no") < batch_no, F.col("weight")).otherwise(0)
        )
        by_station = self._counts.read().groupBy("nearest_station")
        return broadcast_if_small(
            by_station.agg(
                (F.sum("weight") >= stations.MIN_PROPERTIES).alias("is_shown"),
                (n_before >= stations.MIN_PROPERTIES).alias("was_shown"),
            )
        )

    @staticmethod
    def _judged(entries: DataFrame, support: DataFrame, batch_no: int) -> DataFrame:
        """Convert entries with all distances to mart rows with `weight`, `is_new` and support flags."""
        entries = entries.withColumn("is_new", F.col("batch_no") == batch_no)
        candidates = stations.build_station_candidates(entries, "weight", "is_new")
        return candidates.dropna(subset=stations.TOTAL_DISTANCE).join(
            support, "nearest_station"
        )


def _prepare_batch(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    return staging.enrich_with_location(listings, lookup).select(
        *_LOGGED_ROW_SCHEMA.names
    )


def _count_by_station(entries: DataFrame) -> DataFrame:
    candidates = stations.build_station_candidates(entries, "weight", "batch_no")
    return candidates.groupBy("nearest_station", "batch_no").agg(
        F.sum("weight").alias("weight")
    )
