"""Ingest jobs that run on a directory of input tables. All writes go to a scratch lake."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.listings import date_listed
from rooftree.ingest import batches, fields, pages, search
from rooftree.ingest.archive import copy_daily_files
from rooftree.ingest.daily import Crawl, land_crawl, run_ingest
from rooftree.ingest.lookup import parse_release, publish_release
from rooftree.schemas import LISTING, TEXT
from rooftree.sources.catalog import register_sources, table_name
from rooftree.sources.inputs import (
    read_listings_and_lookup,
    read_input,
    read_listings,
    read_pages,
)
from rooftree.sources.lake import LISTINGS_TABLE, LOOKUP_TABLE, Lake
from rooftree.sources.tables import get_distinct_dates

log = logging.getLogger(__name__)


def daily_ingest(
    spark: SparkSession, data_dir: str, test_mode: bool = False
) -> DataFrame:
    """Run the full ingest and return the landed rows from the catalog table.

    This is the first daily step. Only pages linked from a valid search are ingested.
    """
    lake = Lake.scratch(spark)
    release = parse_release(read_input(spark, data_dir, "postcode_csv"))
    run_ingest(lake, Crawl.read(spark, data_dir), release, test_mode=test_mode)
    return spark.table(table_name(lake, LISTINGS_TABLE)).select(*pages.LANDED_COLUMNS)


def batch_schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scraped batch against the schema and return its pass/fail result.

    One invalid row suggests a broken scraper, so the whole batch is kept out of the marts.
    """
    result = batches.validate_and_store_batches(
        Lake.scratch(spark), read_input(spark, data_dir, "scraped_rows")
    )
    _log_failures(result)
    return result.verdicts


def land_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scraped batches on top of the historical data and return daily totals.

    Re-scraping a day is safe: a valid batch overwrites it and a failed batch leaves it unchanged.
    """
    lake = Lake.scratch(spark)
    copy_daily_files(lake, read_listings(spark, data_dir))
    _log_failures(
        batches.land_batches(lake, read_input(spark, data_dir, "scraped_rows"))
    )
    return (
        lake.listings.read()
        .groupBy("ingest_date")
        .agg(
            F.max("source_attempt").alias("source_attempt"),
            F.count("*").alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            F.sum("price").alias("price_sum"),
        )
    )


def failed_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the scraped batches, then replay the days on which every batch failed.

    Past listings cannot be re-scraped, so nulling invalid values is better than losing the day.
    """
    lake = Lake.scratch(spark)
    _log_failures(
        batches.land_batches(lake, read_input(spark, data_dir, "scraped_rows"))
    )
    replay = batches.replay_failed_batches(lake)
    for bad_columns, n_rows in (
        replay.left_behind.groupBy("bad_columns").count().collect()
    ):
        log.warning(
            "%d rows stay in the quarantine for faults in %s", n_rows, bad_columns
        )
    return replay.recovered.select("row_id", "run_date", *LISTING.names, "n_nulled")


def land_crawls_into_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each crawl on top of the history, rerun the oldest, and summarise the catalog table.

    Crawls run past midnight and are retried, so they share dates and must not overwrite each other.
    """
    lake = Lake.scratch(spark)
    copy_daily_files(lake, read_listings(spark, data_dir))
    register_sources(lake)
    requests = read_input(spark, data_dir, "search_requests")
    listing_pages = read_pages(spark, data_dir, "listing_pages")
    run_dates = sorted(get_distinct_dates(requests, "run_date"))
    for run_date in (*run_dates, *run_dates[:1]):
        run_requests = requests.where(F.col("run_date") == run_date)
        land_crawl(
            lake,
            run_requests,
            listing_pages.join(run_requests, "request_id", "left_semi"),
        )
    return (
        spark.table(table_name(lake, LISTINGS_TABLE))
        .groupBy("ingest_date", "run_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            F.sum("price").alias("price_sum"),
        )
    )


def row_schema_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each scraped row and return its numeric fields and invalid columns.

    Use row-level validation for feeds where a few invalid values should not fail a whole day.
    """
    scraped = read_input(spark, data_dir, "scraped_rows")
    numeric_columns = [field.name for field in LISTING if field.dataType != TEXT]
    validated = batches.quarantine_rows(Lake.scratch(spark), scraped)
    return validated.select("row_id", "is_accepted", "bad_columns", *numeric_columns)


def publish_postcode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the current lookup with the new postcode release and return the published table.

    Postcodes are added, retired and moved, so only a full refresh shows which still exist.
    """
    lake = Lake.scratch(spark)
    lake.lookup.overwrite(read_input(spark, data_dir, "postcode_lookup"))
    publish_release(lake, parse_release(read_input(spark, data_dir, "postcode_csv")))
    return lake.lookup.read()


def register_source_tables(
    spark: SparkSession, data_dir: str, registered_on: date = date(2024, 6, 1)
) -> DataFrame:
    """Register the source tables, load the later dates, and return row and key counts.

    SQL users and BI tools query the lake by table name and must see new days without copying data.
    """
    lake = Lake.scratch(spark)
    listings, lookup = read_listings_and_lookup(spark, data_dir)
    is_before_registration = F.col("ingest_date") < registered_on
    copy_daily_files(lake, listings.where(is_before_registration))
    lake.lookup.overwrite(lookup)
    register_sources(lake)
    copy_daily_files(lake, listings.where(~is_before_registration))
    register_sources(lake)

    def count_rows_and_keys(table: str, key: str, *group_by: str) -> DataFrame:
        return (
            spark.table(table_name(lake, table))
            .groupBy(*group_by)
            .agg(F.count("*").alias("n_rows"), F.count_distinct(key).alias("n_keys"))
            .select(F.lit(table).alias("table_name"), "*")
        )

    return count_rows_and_keys(LISTINGS_TABLE, "id", "ingest_date").unionByName(
        count_rows_and_keys(LOOKUP_TABLE, "postcode"), allowMissingColumns=True
    )


def search_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each search request and return the URL of its first result page.

    The site supports only a few listing age limits, so other requests are rejected before fetching.
    """
    requests = read_input(spark, data_dir, "search_requests")
    search.set_aside_invalid(Lake.scratch(spark), requests)
    return search.first_page_urls(requests)


def search_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result pages required for each search and flag those already fetched.

    A crawl is complete only when it has every page implied by the reported result count.
    """
    requests = read_input(spark, data_dir, "search_requests")
    return search.page_plan(requests, read_pages(spark, data_dir, "search_pages"))


def search_pages_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs of all missing result pages for valid searches, including first pages.

    This is the crawler's work queue. Failed fetches reappear in it so that they are retried.
    """
    requests = read_input(spark, data_dir, "search_requests")
    return search.pages_to_fetch(requests, read_pages(spark, data_dir, "search_pages"))


def search_result_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listing links from each result page, excluding the sponsored card at the top.

    The sponsored listing may not match the search. The remaining links are fetched next.
    """
    links = search.result_links(read_pages(spark, data_dir, "search_pages"))
    return links.select("search_page_id", "card_no", "request_id", "url")


def listing_page_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status of each listing page and quarantine unparseable pages.

    The status distinguishes withdrawn listings, failed fetches and site changes.
    """
    return pages.triage(
        Lake.scratch(spark), read_pages(spark, data_dir, "listing_pages")
    )


def listing_price_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price and the type and date of the latest update from each listing page.

    Relative dates such as "yesterday" resolve against the fetch date, so reprocessing is safe.
    """
    extracted = _extract_model_fields(spark, data_dir, fields.price_and_update())
    return extracted.withColumn("date_listed", date_listed()).drop("listing_date")


def listing_station_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the address, the agent and three stations from each listing page.

    The postcode maps a property to its borough, and the stations feed the stations mart.
    """
    return _extract_model_fields(spark, data_dir, fields.location_and_agent())


def listing_rooms_and_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract property type, size, rooms, tenure and annual costs from each listing page.

    These features are used in price analysis, so missing values must not default to zero.
    """
    return _extract_model_fields(spark, data_dir, fields.rooms_and_tenure())


def listing_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the agent's description from each listing page as plain text.

    Keyword reports, matching and the property type model all use this text.
    """
    active_pages = read_pages(spark, data_dir, "listing_pages").where(~pages.is_gone())
    return pages.read_fields(active_pages, fields.description())


def _extract_model_fields(
    spark: SparkSession, data_dir: str, field_specs: fields.Fields
) -> DataFrame:
    pages_with_model = pages.modelled_pages(
        read_pages(spark, data_dir, "listing_pages")
    )
    return pages.read_fields(pages_with_model, field_specs)


def _log_failures(result: batches.BatchValidationResult) -> None:
    for error in result.errors:
        log.error("%s", error)
