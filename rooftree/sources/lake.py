"""Data lake layout: all persisted tables under one root directory."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rooftree import schemas
from rooftree.session import configure
from rooftree.sources.compaction import CompactableTable
from rooftree.sources.landings import DailyLandingTable
from rooftree.sources.loads import LoadTable
from rooftree.sources.naming import quote_identifier
from rooftree.sources.tables import CsvTable, ParquetTable, NullPreservingCsvTable
from rooftree.workspace import new_scratch_path

LISTINGS_TABLE = "raw_listings"
LOOKUP_TABLE = "postcode_lookup"

BATCH_KEY = ("run_date", "attempt")

# Each crawl has its own subpartition within a date, so reingesting it leaves the others intact.
_CRAWL_PARTITION_COLUMNS = ("ingest_date", "run_date")


@dataclass(frozen=True)
class Lake:
    """A root directory on any file system and the catalog database for its tables."""

    spark: SparkSession
    root: str
    database: str = "rooftree"

    def __post_init__(self) -> None:
        configure(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty, temporary lake in the cluster's shared directory."""
        return cls(
            spark, new_scratch_path(spark, "lake"), f"rooftree_{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(
        self, name: str, schema: StructType, *partition_by: str, **kwargs
    ) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), schema, partition_by, **kwargs)

    @property
    def listings(self) -> DailyLandingTable:
        """The daily landing table, with one row per listing observation."""
        return DailyLandingTable(
            self.spark,
            self.path("raw/listings"),
            schemas.LANDED_LISTINGS,
            _CRAWL_PARTITION_COLUMNS,
            optional=("page_id", "source_attempt", "run_date"),
            catalog_name=quote_identifier(self.database, LISTINGS_TABLE),
        )

    @property
    def lookup(self) -> CsvTable:
        """The published postcode lookup."""
        return CsvTable(
            self.spark, self.path("raw/postcode_lookup"), schemas.POSTCODE_LOOKUP
        )

    @property
    def succeeded_batches(self) -> ParquetTable:
        """Scraped batches that passed schema validation, cast to their declared types."""
        return self.table("batches/succeeded", schemas.TYPED_ROWS, *BATCH_KEY)

    @property
    def failed_batches(self) -> CsvTable:
        """Scraped batches that failed schema validation, stored in full and unmodified."""
        path = self.path("batches/failed")
        return NullPreservingCsvTable(self.spark, path, schemas.SCRAPED_ROWS, BATCH_KEY)

    @property
    def accepted_rows(self) -> ParquetTable:
        """Scraped rows that passed row-level validation, cast to their declared types."""
        return self.table("batches/accepted_rows", schemas.TYPED_ROWS, *BATCH_KEY)

    @property
    def quarantined_rows(self) -> ParquetTable:
        """Raw scraped rows that failed row-level validation, with their invalid column names."""
        return self.table("quarantine/rows", schemas.QUARANTINED_ROWS, *BATCH_KEY)

    @property
    def quarantined_pages(self) -> ParquetTable:
        """Listing pages that could not be parsed, with their HTML and the failure reason."""
        schema = schemas.QUARANTINED_PAGES
        optional_cols = ("bad_columns", "run_date")
        return self.table(
            "quarantine/pages",
            schema,
            *_CRAWL_PARTITION_COLUMNS,
            optional=optional_cols,
        )

    @property
    def rejected_requests(self) -> ParquetTable:
        """Search requests that the site would reject, with the rejection reason."""
        return self.table("quarantine/requests", schemas.REJECTED_REQUESTS, "run_date")

    @property
    def features(self) -> LoadTable:
        """The price-to-features mart. Its key is not unique, so appends must be atomic."""
        path = self.path("marts/price_to_features")
        return LoadTable(self.spark, path, schemas.STORED_FEATURES, ("date_listed",))

    @property
    def undated_features(self) -> ParquetTable:
        """Rows quarantined from the features mart because they have no listing date."""
        return self.table(
            "quarantine/undated_features", self.features.files.schema, "load_id"
        )

    @property
    def stations(self) -> CompactableTable:
        """The price-to-stations mart."""
        path = self.path("marts/price_to_stations")
        return CompactableTable(
            self.spark, path, schemas.PRICE_TO_STATIONS, ("date_listed",)
        )
