"""Import archived daily files from another system."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.concurrency import run_concurrently
from rooftree.ingest.lookup import publish_release, read_release
from rooftree.plans.serving import create_staging_views
from rooftree.plans.staging import build_staged_listings
from rooftree.schemas import DOUBLE, LISTING, RAW_LISTINGS, TEXT, build_schema
from rooftree.sources.inputs import has_too_few_partitions
from rooftree.sources.lake import Lake

_DAILY_FILE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9].parquet"


def read_daily_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read files named `YYYY-MM-DD.parquet`, deriving `ingest_date` from the file name.

    Column names are case-insensitive, the listing date column may be named `date`, and NaN values
    are converted to null.
    """
    reader = spark.read.schema(build_schema(LISTING, date=TEXT))
    double_cols = [field.name for field in LISTING if field.dataType == DOUBLE]
    normalized_cols = {
        "ingest_date": F.substring_index("_metadata.file_name", ".", 1).cast("date"),
        "listing_date": F.coalesce("listing_date", "date"),
        **{name: F.nanvl(name, F.lit(None)) for name in double_cols},
    }
    df = reader.parquet(archive_dir, pathGlobFilter=_DAILY_FILE_GLOB)
    return df.withColumns(normalized_cols).select(*RAW_LISTINGS.names)


def copy_daily_files(lake: Lake, listings: DataFrame) -> None:
    """Copy rows from daily files into the lake, overwriting the matching date partitions.

    Rows from full crawls are preserved. The input files are already split by date, so they are
    shuffled only if there are too few partitions to use all cores.
    """
    replace(
        lake.listings, rebalance=has_too_few_partitions(listings)
    ).replace_partitions(listings)


def load_history(lake: Lake, listings: DataFrame, lookup: DataFrame) -> None:
    """Copy daily files into the lake and publish their lookup."""
    run_concurrently(
        lake.spark,
        lambda: copy_daily_files(lake, listings),
        lambda: publish_release(lake, lookup),
    )


def import_archive(lake: Lake, archive_dir: str, lookup_csv: str) -> None:
    """Import a directory of daily files and a lookup CSV, then create the staging views.

    The import is idempotent and does not modify the source files.
    """
    load_history(
        lake,
        read_daily_files(lake.spark, archive_dir),
        read_release(lake.spark, lookup_csv),
    )
    create_staging_views(lake)


def summarize_landed_listings(lake: Lake) -> DataFrame:
    """Summarize listings by ingest date and borough, counting unmatched listings separately.

    Use these totals to reconcile an import against the source system.
    """
    lookup = lake.lookup.read().withColumn("borough", F.struct("borough"))
    staged = build_staged_listings(lake.listings.read(), lookup, keep_unmatched=True)
    is_matched = F.col("borough").isNotNull().alias("is_matched")
    return staged.groupBy("ingest_date", is_matched, "borough.borough").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count("date_listed").alias("n_dated"),
        F.sum("price").alias("price_sum"),
    )
