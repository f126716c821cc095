"""A table with atomic appends, tracked by load id."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.schemas import TEXT, build_schema
from rooftree.sources import folders
from rooftree.sources.compaction import CompactableTable
from rooftree.sources.tables import Days, ParquetTable

FULL_LOAD = "full"


class LoadTable(CompactableTable):
    """A date-partitioned table whose appends become visible to readers atomically.

    A plain append commits files one at a time, so a failure can leave a key partially written and
    a rerun would treat it as already loaded. To prevent this, every row is tagged with its
    `load_id`, and readers filter out uncommitted loads.
    """

    @property
    def files(self) -> ParquetTable:
        """The underlying Parquet table, including `load_id` and rows from uncommitted loads."""
        return ParquetTable(
            self.spark,
            self.home,
            build_schema(self.schema, load_id=TEXT),
            self.partition_by,
        )

    def unfinished_loads(self) -> list[str]:
        """Return the ids of interrupted or in-progress loads."""
        return folders.list_names(self.spark, f"{self.path}/_unfinished")

    def read(self) -> DataFrame:
        return self.with_loads().drop("load_id")

    def read_days(self, dates: Days) -> DataFrame:
        return self.with_loads(dates).drop("load_id")

    def read_load(self, load_id: str | None) -> DataFrame:
        """Read the rows written by a single load."""
        return self.with_loads().where(F.col("load_id") == load_id).drop("load_id")

    def with_loads(self, dates: Days | None = None) -> DataFrame:
        """Read committed rows with their `load_id`, optionally filtered to `dates`."""
        return self._stored(dates)

    def overwrite(self, df: DataFrame) -> None:
        self.files.overwrite(df.withColumn("load_id", F.lit(FULL_LOAD)))

    def replace_partitions(self, df: DataFrame) -> None:
        super().replace_partitions(df.withColumn("load_id", F.lit(FULL_LOAD)))

    def append(self, df: DataFrame) -> str:
        """Append rows atomically and return the new load id."""
        load_id = uuid.uuid4().hex
        marker_path = f"{self.path}/_unfinished/{load_id}"
        folders.create_marker(self.spark, marker_path)
        super().append(df.withColumn("load_id", F.lit(load_id)))
        folders.remove(self.spark, marker_path)
        return load_id

    def _stored(self, dates: Days | None = None) -> DataFrame:
        df = super()._stored(dates)
        uncommitted_ids = self.unfinished_loads()
        return (
            df.where(~F.col("load_id").isin(uncommitted_ids)) if uncommitted_ids else df
        )
