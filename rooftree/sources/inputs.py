"""Readers for the feed's input tables, each a Parquet file or directory under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooftree import schemas
from rooftree.session import configure
from rooftree.sources import folders
from rooftree.sources.lake import Lake

INPUT_SCHEMAS = {
    "raw_listings": schemas.RAW_LISTINGS,
    "later_listings": schemas.RAW_LISTINGS,
    "scraped_rows": schemas.SCRAPED_ROWS,
    "search_requests": schemas.SEARCH_REQUESTS,
    "search_pages": schemas.SEARCH_PAGES,
    "listing_pages": schemas.LISTING_PAGES,
    "postcode_lookup": schemas.POSTCODE_LOOKUP,
    "postcode_csv": schemas.POSTCODE_CSV,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema.

    For `raw_listings` and `postcode_lookup`, `data_dir` may also be the root of a lake.
    """
    path = input_path(data_dir, table_name)
    schema = INPUT_SCHEMAS[table_name]
    if not folders.exists(spark, path):
        lake = Lake(spark, str(data_dir))
        lake_table = {
            "raw_listings": lake.listings,
            "postcode_lookup": lake.lookup,
        }.get(table_name)
        if lake_table and lake_table.exists():
            return lake_table.read().select(*schema.names)
    return configure(spark).read.schema(schema).parquet(path)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw listing observations."""
    return read_input(spark, data_dir, "raw_listings")


def read_listings_and_lookup(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw listings and the postcode lookup, which most jobs need together."""
    return read_listings(spark, data_dir), read_input(
        spark, data_dir, "postcode_lookup"
    )


def read_pages(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of HTML pages, repartitioning it for parsing if needed."""
    return repartition_if_needed(read_input(spark, data_dir, table_name))


def has_too_few_partitions(df: DataFrame) -> bool:
    """Return whether a newly read DataFrame would leave at least half the cores idle."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_needed(pages_df: DataFrame) -> DataFrame:
    """Repartition newly read pages across all cores if they have too few input splits.

    HTML compresses so well that a day's crawl can fit in one input split and keep one core busy
    for minutes.
    """
    parallelism = pages_df.sparkSession.sparkContext.defaultParallelism
    return (
        pages_df.repartition(parallelism)
        if has_too_few_partitions(pages_df)
        else pages_df
    )
