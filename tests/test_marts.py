"""Tests for staging and both marts, covering hand-computed results and incremental builds."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rooftree.plans import build, current, features, staging, station_log, stations
from rooftree.plans.manifest import Backlog
from rooftree.reports import dashboard
from rooftree.sources import folders
from rooftree.sources.lake import Lake
from tests.support.builders import (
    DAY,
    NOON,
    listing,
    listing_page,
    listing_pages,
    listings,
    lookup,
)
from tests.support.compare import assert_same_rows
from tests.support.mishaps import list_data_files, list_partitions, stopping_at

pytestmark = pytest.mark.usefixtures("spark")

LATER_DATE = date(2024, 3, 10)
UNDATED_PARTITION = "date_listed=__HIVE_DEFAULT_PARTITION__"


def home(id, price, bedrooms, band_inputs, distances, **changes):
    measures = dict(
        zip(["lease_length_years", "size_sqm", "service_charge"], band_inputs)
    )
    station_pairs = zip("ABC", distances)
    return listing(
        id,
        price=price,
        bedrooms=bedrooms,
        stations=station_pairs,
        **measures,
        **changes,
    )


def make_relisting(id, **changes):
    return listing(
        id, **{"listing_date": str(LATER_DATE), "ingest_date": LATER_DATE, **changes}
    )


def make_five_listings():
    return [listing(id) for id in range(1, 6)]


@pytest.fixture
def quirks():
    """Return one edge case listing for each business rule in the marts."""
    defaults = (95, 65, 1500)
    nulls = (None, None, None)
    return listings(
        home(1, 500_000, 2, defaults, (0.1, 0.2, 0.3)),
        home(1, 480_000, 2, defaults, (0.1, 0.2, 0.3), listing_date=str(LATER_DATE)),
        home(2, 300_000, 0, (240, 320, 12_000), (0.2, 0.2, 0.3)),
        home(3, 300_001, None, defaults, (0.2, 0.1, 0.3)),
        home(
            4, 1_000_000, 3, nulls, (0.1, 0.2, 0.3), property_type="Block of Apartments"
        ),
        home(5, 1_000_000, 3, (None, None, 0), (0.1, 0.2, 0.1)),
        home(6, 700_000, 12, defaults, (0.2, 0.2, 0.2)),
        home(7, 700_000, 2, defaults, (0.1, 0.2, 0.3), postcode="ZZ9 9ZZ"),
        home(8, 700_000, 2, defaults, (0.1, 0.2, 0.3), outcode=None),
        home(9, 899_999, 4, (999, 19.99, 0.5), (0.1, None, None), listing_date=None),
        home(10, 899_999, 4, defaults, (0.3, 0.1, 0.1), property_type=None),
    )


def test_staging_drops_unmatched_listings_unless_keep_unmatched_is_set(quirks):
    staged_df = staging.build_staged_listings(quirks, lookup())
    expected = [(1, 250_000), (1, 240_000), (2, 300_000), (3, 300_001), (4, 333_333)]
    expected += [(5, 333_333), (6, 58_333), (9, 225_000), (10, 225_000)]
    assert_same_rows(staged_df.select("id", "price_per_bedroom"), expected)
    with_unmatched_df = staging.build_staged_listings(
        quirks, lookup(), keep_unmatched=True
    )
    assert_same_rows(
        with_unmatched_df.where("borough IS NULL").select("id"), [(7,), (8,)]
    )


def test_features_mart_assigns_bands_to_single_dwellings(quirks):
    band_columns = ["lease_length_bands", "size_sqm_bands", "service_charge_bands"]
    assert_same_rows(
        features.build_feature_rows(quirks, lookup()).select(
            "id", "date_listed", *band_columns
        ),
        [
            (1, DAY, "81 - 100", "61 - 80", "1001 - 2000"),
            (1, LATER_DATE, "81 - 100", "61 - 80", "1001 - 2000"),
            (2, DAY, None, None, None),
            (5, DAY, None, None, "0"),
            (9, None, "240+", "1 - 20", "1 - 1000"),
        ],
    )


def test_property_with_null_distances_counts_toward_station_minimum_but_is_excluded(
    quirks,
):
    latest_df = staging.get_latest_matched(quirks, lookup(), *stations.SOURCE_COLUMNS)
    mart_df = stations.build_price_to_stations(latest_df, min_properties=4)
    assert_same_rows(
        mart_df.select("id", "nearest_station", stations.TOTAL_DISTANCE),
        [(5, "C", 0.4), (6, "C", 0.6), (10, "C", 0.5)],
    )


def test_incremental_builds_are_append_only_and_idempotent(lake):
    history = [*make_five_listings(), listing(6, listing_date=None)]
    build.build_models(lake, listings(*history), lookup())
    initial_files = list_data_files(lake.features) | list_data_files(lake.stations)

    history += [
        make_relisting(1, price=1),
        make_relisting(1, price=2),
        make_relisting(2, listing_date=str(DAY)),
    ]
    for _ in range(2):
        build.build_models(lake, listings(*history), lookup())

    expected = [(id, DAY, 500_000) for id in range(1, 6)] + [
        (6, None, 500_000),
        (1, LATER_DATE, 1),
    ]
    for mart, rows in (
        (lake.features, [*expected, (1, LATER_DATE, 2)]),
        (lake.stations, expected),
    ):
        assert_same_rows(mart.read().select("id", "date_listed", "price"), rows)
        assert list_partitions(mart) == {
            f"date_listed={DAY}",
            f"date_listed={LATER_DATE}",
            UNDATED_PARTITION,
        }
    assert initial_files < list_data_files(lake.features) | list_data_files(
        lake.stations
    )


def test_daily_build_skips_processed_files(lake):
    lake.listings.overwrite(listings(*make_five_listings()))
    build.build_lake(lake, lookup())
    for file in list_data_files(lake.listings):
        file.write_bytes(b"spoilt on purpose: reading this file would fail")

    assert build.build_lake(lake, lookup()).features_load is None
    lake.listings.append(listings(make_relisting(1), make_relisting(6)))
    build.build_lake(lake, lookup())
    assert lake.features.read().count() == lake.stations.read().count() == 7


def test_incremental_builds_match_full_history_builds(spark, lake, monkeypatch):
    monkeypatch.setattr(station_log, "BATCHES_PER_COMPACTION", 3)
    reference_lake = Lake.scratch(spark)
    extended_lookup_df = lookup(("Z1 1ZZ", "Newtown"))
    late_arrival = {
        "listing_date": "2024-03-05",
        "ingest_date": LATER_DATE + timedelta(days=1),
    }
    batches = [
        ([*make_five_listings()[:4], listing(7, "Z1 1ZZ")], lookup()),
        ([make_relisting(1, price=1), make_relisting(5)], lookup()),
        ([listing(1, **late_arrival), listing(2, **late_arrival)], lookup()),
        ([make_relisting(5), make_relisting(6)], lookup()),
        ([], extended_lookup_df),
    ]
    for batch_number, (rows, lookup_df) in enumerate(batches, start=1):
        lake.listings.replace_partitions(listings(*rows))
        if batch_number == 3:
            with stopping_at(Backlog, "mark_built"):
                build.build_lake(lake, lookup_df)
        build.build_lake(lake, lookup_df)
        build.build_models(reference_lake, lake.listings.read(), lookup_df)
        assert_same_rows(lake.features.read(), reference_lake.features.read())
        assert_same_rows(lake.stations.read(), reference_lake.stations.read())
    assert lake.stations.read().count() == 9


def test_next_build_reprocesses_partitions_read_by_interrupted_full_refresh(lake):
    lake.listings.overwrite(listings(*make_five_listings()))
    build.build_lake(lake, lookup(), [build.STATIONS_MART])
    lake.listings.append(listings(make_relisting(6)))
    with stopping_at(station_log.StationLog, "restart", once_done=True):
        build.build_lake(lake, lookup(), [build.STATIONS_MART], full_refresh=True)
    build.build_lake(lake, lookup(), [build.STATIONS_MART])
    assert lake.stations.read().count() == 6


def test_full_refresh_removes_stale_partitions(lake):
    build.build_models(
        lake, listings(*make_five_listings(), make_relisting(9)), lookup()
    )
    build.build_models(
        lake, listings(*make_five_listings()), lookup(), full_refresh=True
    )
    assert (
        list_partitions(lake.features)
        == list_partitions(lake.stations)
        == {f"date_listed={DAY}"}
    )


def test_null_date_blocks_appends_only_in_strict_mode(lake):
    models = [build.FEATURES_MART]
    build.build_models(
        lake, listings(listing(1, listing_date=None)), lookup(), models, strict=True
    )
    build.build_models(lake, listings(listing(2)), lookup(), models, strict=True)
    assert lake.features.read().count() == 1
    build.build_models(lake, listings(listing(2)), lookup(), models)
    assert lake.features.read().count() == 2


def test_build_adds_previously_unmatched_listings_after_lookup_update(lake):
    history_df = listings(listing(1, "Z1 1ZZ"), make_relisting(2))
    for lookup_df in (lookup(), lookup(("Z1 1ZZ", "Newtown"))):
        build.build_models(lake, history_df, lookup_df, [build.FEATURES_MART])
    matched_df = lake.features.read().select("id", "borough")
    assert_same_rows(matched_df, [(1, "Newtown"), (2, "Avermoor")])


def test_builds_only_selected_model_after_its_upstream_views(spark, lake):
    result = build.build_models(
        lake, listings(*make_five_listings()), lookup(), [build.STATIONS_MART]
    )
    assert result.built == (build.LOOKUP_VIEW, build.LISTINGS_VIEW, build.STATIONS_MART)
    assert spark.table(build.LISTINGS_VIEW).count() == lake.stations.read().count() == 5
    assert not lake.features.exists()
    with pytest.raises(ValueError, match="price_to_parks"):
        build.build_models(lake, listings(), lookup(), ["price_to_parks"])


@pytest.mark.parametrize("offered_again", [[1], []])
def test_next_daily_cycle_recovers_from_failure_after_ingestion(lake, offered_again):
    lake.listings.overwrite(listings(*make_five_listings()))
    build.build_models(lake, lake.listings.read(), lookup())
    with stopping_at(build, "build_lake"):
        build.run_daily_cycle(lake, listing_pages(listing_page(1)), lookup())

    next_day_page = listing_page(2, fetched_at=NOON + timedelta(days=1))
    pages_df = listing_pages(*map(listing_page, offered_again), next_day_page)
    added_df = build.run_daily_cycle(lake, pages_df, lookup())
    assert_same_rows(added_df.select("id"), [(4_000_001,), (4_000_002,)])
    assert lake.listings.read().count() == lake.features.read().count() == 7


def test_backfill_in_arbitrary_batches_matches_daily_runs(spark, lake):
    days = [DAY + timedelta(days=n) for n in range(3)]
    backlog_df = listings(
        *(
            listing(id, price=n, ingest_date=day)
            for n, day in enumerate(days)
            for id in (n, n + 1)
        ),
        *(listing(9, listing_date=None, ingest_date=day) for day in (*days, days[0])),
    )
    features_df = features.build_feature_rows(backlog_df, lookup())
    reference_lake = Lake.scratch(spark)
    for day in days:
        features.append_features(
            reference_lake, features_df.where(F.col("ingest_date") == day)
        )

    undated_df = features_df.where("date_listed IS NULL")
    for batch_df in (
        undated_df,
        staging.filter_by_ingest_date(features_df, None, days[1]),
        features_df,
    ):
        features.backfill_features(lake, batch_df)
    assert_same_rows(lake.features.read(), reference_lake.features.read())
    assert_same_rows(
        features.build_backfill_log(lake, backlog_df, lookup()),
        [(days[0], 4, 4, 4), (days[1], 3, 1, 5), (days[2], 3, 1, 6)],
    )


def test_merge_applies_reported_and_unreported_changes(lake):
    lake.stations.overwrite(
        stations.build_station_rows(
            listings(*make_five_listings(), listing(6)), lookup()
        )
    )
    source_df = listings(
        *make_five_listings(), make_relisting(1), listing(2, bedrooms=1.0), listing(7)
    )
    source_df = stations.build_station_rows(source_df, lookup())
    changes_df = stations.merge_stations(lake, source_df).select("id", "action")
    assert_same_rows(changes_df, [(1, "update"), (6, "delete"), (7, "insert")])
    assert_same_rows(lake.stations.read(), source_df)
    assert stations.merge_stations(lake, source_df).isEmpty()


def test_upserts_are_order_independent_idempotent_and_safe_to_retry(lake):
    last_seen = date(2024, 5, 1)
    march_df = listings(make_relisting(1, price=9), listing(2))
    may_df = listings(listing(1, ingest_date=last_seen))
    current.upsert_current(lake, may_df)
    with stopping_at(folders, "create_marker"):
        current.upsert_current(lake, march_df)
    for batch_df in (march_df, may_df, march_df):
        current.upsert_current(lake, batch_df)
    assert_same_rows(
        current.read_current(lake).select("id", "price", "first_seen", "last_seen"),
        [(1, 9, LATER_DATE, last_seen), (2, 500_000, DAY, DAY)],
    )


@pytest.mark.parametrize(
    ("selection", "n_shown"),
    [
        (dashboard.NO_FILTER, 8),
        (dashboard.DashboardFilter(date_from=LATER_DATE), 2),
        (dashboard.DashboardFilter(date_to=DAY), 5),
        (dashboard.DashboardFilter(DAY, LATER_DATE, ["Corvenham"]), 1),
        (dashboard.DashboardFilter(boroughs=[]), 0),
    ],
)
def test_filters_apply_to_every_dashboard_page(selection, n_shown):
    raw_df = listings(
        *make_five_listings(), make_relisting(6), listing(7, listing_date=None)
    )
    raw_df = raw_df.unionByName(listings(make_relisting(8, postcode="N1 9GU")))
    features_df = features.build_feature_rows(raw_df, lookup())
    summary_df = dashboard.summary_page(features_df, selection).where("level = 'all'")
    stations_df = dashboard.stations_page(
        stations.build_station_rows(raw_df, lookup()), selection
    )
    assert (
        summary_df.first().n_listings
        == stations_df.toPandas().n_properties.sum()
        == n_shown
    )
    assert (
        dashboard.leasehold_page(features_df, selection).toPandas().n_listings.sum()
        == 2 * n_shown
    )
