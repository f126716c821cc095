"""Merge-on-read state with one row per key, where an upsert appends only the affected keys."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rooftree.sources import folders
from rooftree.sources.catalog import create_database, table_name
from rooftree.sources.lake import Lake
from rooftree.sources.naming import register_table
from rooftree.sources.tables import ParquetTable, create_empty_df


@dataclass(frozen=True, kw_only=True)
class MergeOnReadTable(ParquetTable):
    """A table whose updates are hash-bucketed by `key` and merged by `combine` on read.

    `combine` must group by `key` and be insensitive to row order and duplicates. Bucketing lets it
    run without a shuffle. After `max_updates` appends, the table is compacted into its merged
    form, with the bucket count recomputed to target about `bucket_bytes` per bucket.
    """

    lake: Lake
    key: str
    combine: Callable[[DataFrame], DataFrame]
    max_updates: int = 16
    bucket_bytes: int = 64 * 2**20

    def read(self) -> DataFrame:
        return self.combine(self._stored())

    def append(self, df: DataFrame) -> None:
        """Upsert rows. The operation is idempotent, so it is safe to retry after a failure."""
        n_updates = folders.get_max_numeric_name(self.spark, f"{self.path}/_updates")
        n_buckets = self._buckets()
        if not n_buckets or n_updates >= self.max_updates:
            return self.overwrite(self._stored().unionByName(self._declared(df)))
        self._insert(self.path, n_buckets, df)
        folders.create_marker(self.spark, f"{self.path}/_updates/{n_updates + 1}")

    def _buckets(self) -> int:
        """Return the bucket count stored with the data. Reading with any other would lose rows."""
        return folders.get_max_numeric_name(self.spark, f"{self.path}/_buckets")

    def _stored(self) -> DataFrame:
        if n_buckets := self._buckets():
            return self.spark.table(self._registered(self.path, n_buckets))
        return create_empty_df(self.spark, self.schema)

    def _fill(self, path: str, df: DataFrame) -> None:
        size_bytes = (
            folders.get_size_bytes(self.spark, self.path) if self.exists() else 0
        )
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(math.ceil(size_bytes / self.bucket_bytes), shuffle_partitions)
        if folders.exists(self.spark, path):
            # Clear the second-to-last version stored here, as its bucket count may differ.
            super()._fill(path, create_empty_df(self.spark, self.schema))
        self._insert(path, n_buckets, df)
        folders.create_marker(self.spark, f"{path}/_buckets/{n_buckets}")

    def _insert(self, path: str, n_buckets: int, df: DataFrame) -> None:
        bucketed_df = self.combine(self._declared(df)).repartition(n_buckets, self.key)
        self._declared(bucketed_df).write.insertInto(self._registered(path, n_buckets))

    def _registered(self, path: str, n_buckets: int) -> str:
        """Register the table and return its name. Spark reads bucketing only from the catalog."""
        digest = uuid.uuid5(uuid.NAMESPACE_URL, path).hex
        name = table_name(self.lake, f"buckets_{n_buckets}_{digest}")
        create_database(self.lake)
        bucket_clause = f"CLUSTERED BY ({self.key}) INTO {n_buckets} BUCKETS"
        register_table(
            ParquetTable(self.spark, f"{path}/rows", self.schema), name, bucket_clause
        )
        return name
