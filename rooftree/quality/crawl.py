"""Crawl quality checks: unfetched links and schema drift in the site's embedded data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.documents import outline
from rooftree.ingest import site
from rooftree.ingest.daily import Crawl
from rooftree.ingest.pages import documented_pages, is_gone
from rooftree.ingest.search import result_links, wanted_links
from rooftree.operators.joins import clear_partitioning
from rooftree.workspace import materialize

_LINK_KEY = ["request_id", "url"]


def _get_link_outcomes(links: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Return `is_link`, `last_tried_at` and `is_gone` (null if no page) per request and URL."""
    fetches = listing_pages.select(*_LINK_KEY, is_gone().alias("is_gone"), "fetched_at")
    return (
        links.select(*_LINK_KEY, F.lit(True).alias("is_link"))
        .unionByName(
            fetches.withColumn("is_link", F.lit(False)), allowMissingColumns=True
        )
        .groupBy(*_LINK_KEY)
        .agg(
            F.bool_or("is_link").alias("is_link"),
            F.bool_and("is_gone").alias("is_gone"),
            F.max("fetched_at").alias("last_tried_at"),
        )
    )


def compute_coverage(crawl: Crawl) -> DataFrame:
    """Count each request's fetched, removed and missing links, and fetches that match no link."""
    is_link = F.col("is_link")
    is_removed = F.col("is_gone")
    counts = (
        _get_link_outcomes(result_links(crawl.search_pages), crawl.listing_pages)
        .groupBy("request_id")
        .agg(
            F.count_if(is_link).alias("n_links"),
            F.count_if(is_link & ~is_removed).alias("n_fetched"),
            F.count_if(is_link & is_removed).alias("n_gone"),
            F.count_if(is_link & is_removed.isNull()).alias("n_missing"),
            F.count_if(~is_link).alias("n_stray"),
        )
    )
    return (
        crawl.requests.select("request_id").join(counts, "request_id", "left").fillna(0)
    )


def find_links_to_refetch(crawl: Crawl) -> DataFrame:
    """Return links that ingestion needs but has no page for, with the last failed attempt's date."""
    links = wanted_links(crawl.requests, crawl.search_pages)
    return (
        _get_link_outcomes(links, crawl.listing_pages)
        .where(F.col("is_link") & F.col("is_gone").isNull())
        .select(*_LINK_KEY, F.to_date("last_tried_at").alias("last_tried_on"))
    )


def compute_schema_drift(listing_pages: DataFrame) -> DataFrame:
    """Return the count and share of parseable pages per day, key path and JSON type.

    Most of a day's pages share a few schemas, so schemas are counted before they are exploded.
    """
    page_schema = outline(F.col("document"), site.MODEL_KEY)
    schema_counts = materialize(
        documented_pages(listing_pages)
        .select(
            "page_id",
            F.to_date("fetched_at").alias("fetch_date"),
            page_schema.alias("shape"),
        )
        .distinct()
        .groupBy("fetch_date", "shape")
        .count()
    )
    daily_totals = schema_counts.groupBy("fetch_date").agg(
        F.sum("count").alias("n_day")
    )
    return (
        schema_counts.select("fetch_date", "count", F.inline("shape"))
        .groupBy("fetch_date", "path", "json_type")
        .agg(F.sum("count").alias("n_pages"))
        .join(clear_partitioning(daily_totals), "fetch_date")
        .withColumn("share", F.col("n_pages") / F.col("n_day"))
        .drop("n_day")
    )
