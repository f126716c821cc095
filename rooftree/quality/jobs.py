"""Data quality jobs that run on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rooftree.ingest.daily import Crawl
from rooftree.ingest.lookup import parse_release
from rooftree.plans.features import build_feature_rows
from rooftree.quality import crawl, feed, lookup, marts
from rooftree.sources.inputs import (
    read_listings_and_lookup,
    read_input,
    read_listings,
    read_pages,
)


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each search's links with the listing pages fetched for it.

    Missed links leave gaps in the data, and fetches that match no link waste the crawl budget.
    """
    return crawl.compute_coverage(Crawl.read(spark, data_dir))


def listing_links_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links from valid searches that were never fetched successfully.

    This is the crawler's retry list. Removed listings are excluded.
    """
    return crawl.find_links_to_refetch(Crawl.read(spark, data_dir))


def page_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily schema drift in the keys and types of the pages' embedded JSON.

    A renamed key silently turns a column to null. This report exposes it on the first day.
    """
    return crawl.compute_schema_drift(read_pages(spark, data_dir, "listing_pages"))


def daily_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every daily file.

    A sudden change in null count, distinct count or range shows when a problem began.
    """
    return feed.profile_columns(read_listings(spark, data_dir))


def documented_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing types, property types and tenures outside the documented sets.

    Each such value appears as an unexpected category on the dashboard.
    """
    return feed.find_undocumented_values(read_listings(spark, data_dir))


def late_listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each daily file's rows are and how many listing dates they span.

    The marts are partitioned by listing date, so this also counts the partitions an append affects.
    """
    return feed.measure_lateness(read_listings(spark, data_dir))


def leaked_description_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that probably contain another listing's description.

    These descriptions distort keyword reports and cause false matches between unrelated properties.
    """
    return feed.find_leaked_descriptions(read_listings(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise feed activity per day, including days with no file.

    This separates new properties from existing ones relisted at a lower price.
    """
    return feed.summarise_daily_activity(read_listings(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days whose file is missing, or far smaller or larger than usual for its weekday.

    Row-level checks cannot detect a crawl that stopped early or backfilled a gap.
    """
    return feed.detect_volume_anomalies(read_listings(spark, data_dir))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split one station into several.

    The mart's minimum count applies to each variant, so properties with rare spellings are dropped.
    """
    return feed.find_station_name_variants(read_listings(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the postcodes, stations and agents that account for at least 1% of the feed.

    These keys bias averages and cause join skew. Finding them takes one inexpensive scan.
    """
    return feed.find_frequent_keys(read_listings(spark, data_dir))


def unmatched_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the postcodes whose listings are dropped or duplicated in staging.

    This lists the lookup entries to fix, with the number of affected rows for each.
    """
    return lookup.find_problem_postcodes(*read_listings_and_lookup(spark, data_dir))


def unmatched_borough_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer boroughs for unmatched postcodes from the normalized postcode or outcode.

    This shows which boroughs are missing listings, and the confidence of each inference.
    """
    return lookup.infer_boroughs(*read_listings_and_lookup(spark, data_dir))


def lookup_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what publishing the new postcode release would change, and for how many rows.

    Staging joins all history to the current lookup, so a release also affects historical listings.
    """
    listings, current_lookup = read_listings_and_lookup(spark, data_dir)
    release = parse_release(read_input(spark, data_dir, "postcode_csv"))
    return lookup.compute_release_impact(release, current_lookup, listings)


def features_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts at each step from raw listings to the features mart.

    When the mart's row count differs from the daily file's, this identifies the rule responsible.
    """
    return marts.compute_row_funnel(*read_listings_and_lookup(spark, data_dir))


def missed_price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stale prices in the append-only mart that a later file corrected.

    Use this to decide when a full refresh is needed.
    """
    return marts.find_missed_corrections(
        build_feature_rows(*read_listings_and_lookup(spark, data_dir))
    )


def strict_append_audit(
    spark: SparkSession, data_dir: str, stored_through: date = date(2024, 3, 31)
) -> DataFrame:
    """Compare what the strict and null-safe append rules would add to the features mart.

    With SQL `NOT IN`, one null date silently blocks all appends. This report measures the impact.
    """
    return marts.audit_append_rules(
        build_feature_rows(*read_listings_and_lookup(spark, data_dir)), stored_through
    )
