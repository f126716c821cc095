"""Parquet and CSV tables with a declared schema, and the write modes that the jobs use.

Each table has one writer at a time. Data files are added and removed only through Spark's commit
protocol, which requires a file system with atomic directory renames.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftree.concurrency import run_concurrently
from rooftree.sources import folders

# Comma-separated, double-quoted fields. Quotes are escaped by doubling; whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"

Days = Collection[date | None]


def get_distinct_dates(df: DataFrame, column: str) -> set[date | None]:
    """Collect a column's distinct dates. The result grows with the date range, not the row count."""
    return {day for (day,) in df.select(column).distinct().collect()}


def build_date_filter(column: str, days: Days) -> Column:
    """Build a filter on `days` that supports partition pruning. `None` matches null dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days if day)
    in_dates = (
        F.expr(f"{column} IN ({date_literals})") if date_literals else F.lit(False)
    )
    return in_dates | F.col(column).isNull() if None in days else in_dates


def folder_name(column: str, value: date | int | None) -> str:
    """Return the Hive-style directory name of a partition."""
    return f"{column}={NULL_PARTITION if value is None else value}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize out of joins and unions."""
    return spark.range(1).selectExpr(*_build_select_exprs(schema, present=())).limit(0)


def _build_select_exprs(schema: StructType, present: Collection[str]) -> list[str]:
    return [
        (
            field.name
            if field.name in present
            else f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        )
        for field in schema
    ]


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table, optionally partitioned by date or integer columns. Reads as empty if absent.

    Columns listed in `optional` may be omitted on write and are then stored as null.
    With `rebalance`, a small partition is written as one file and a skewed one is split across tasks.
    """

    spark: SparkSession
    home: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    rebalance: bool = True

    file_format: ClassVar[str] = "parquet"
    options: ClassVar[dict[str, str]] = {}
    read_options: ClassVar[dict[str, str]] = {}

    @property
    def places(self) -> tuple[str, str]:
        """The two directories that `overwrite` alternates between."""
        return self.home, f"{self.home}.twin"

    @property
    def path(self) -> str:
        """The directory of the current table version."""
        return self.places[self._version() % 2]

    def exists(self) -> bool:
        return folders.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._scan([self.path] if self.exists() else [])

    def read_days(self, days: Days) -> DataFrame:
        """Read the given date partitions without listing files in any other partition."""
        path = self.path
        requested = {folder_name(self.partition_by[0], day) for day in days}
        existing = requested.intersection(folders.list_names(self.spark, path))
        return self._scan([f"{path}/{name}" for name in sorted(existing)])

    def overwrite(self, df: DataFrame) -> None:
        """Atomically overwrite the whole table. `df` may be derived from the table itself.

        The new version is written to the inactive directory and committed by creating a marker
        file, so the previous version stays readable after a failure at any point.
        """
        current_version = self._version()
        new_version = current_version + 1 if current_version or self.exists() else 0
        self._fill(self.places[new_version % 2], df)
        if new_version:
            folders.create_marker(self.spark, f"{self.home}.versions/{new_version}")

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        # The default staging directory would also commit completed task output from a killed run.
        staging_options = {_ATTEMPT_ID_KEY: secrets.randbits(31)}
        self._writer(df).save(self.path, mode="append", **staging_options)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def replace_days(
        self, df: DataFrame, days: Days, column: str | None = None
    ) -> None:
        """Overwrite the given date partitions from `df`, truncating those it has no rows for.

        `days` are values of `column`, which defaults to the first partition column.
        """
        if not days:
            return
        column = column or self.partition_by[0]
        df = df.where(build_date_filter(column, days))
        existing = self._stored_partitions(column, days)
        self.replace_partitions(df)
        if existing and (to_truncate := existing - self._partitions_of(df)):
            self._empty(to_truncate)

    def _version(self) -> int:
        return folders.get_max_numeric_name(self.spark, f"{self.home}.versions")

    def _fill(self, path: str, df: DataFrame) -> None:
        self._writer(df).save(path, mode="overwrite", partitionOverwriteMode="static")

    def _partitions_of(self, df: DataFrame) -> set[str]:
        values = self._declared(df).select(*self.partition_by).distinct().collect()
        return {"/".join(map(folder_name, self.partition_by, row)) for row in values}

    def _stored_partitions(self, column: str, days: Days) -> set[str]:
        date_glob = "{" + ",".join(folder_name(column, day) for day in days) + "}"
        level_globs = (
            date_glob if level == column else f"{level}=*"
            for level in self.partition_by
        )
        return (
            folders.glob_paths(self.spark, self.path, "/".join(level_globs))
            if days
            else set()
        )

    def _empty(self, partitions: Collection[str]) -> None:
        path = self.path
        empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)

        def make_truncate_task(partition: str):
            writer = empty_df.write.format(self.file_format).options(**self.options)
            return lambda: writer.save(f"{path}/{partition}", mode="overwrite")

        run_concurrently(self.spark, *map(make_truncate_task, partitions))

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.options(
            basePath=self.path, **self.options, **self.read_options
        )
        return reader.load(paths, self.file_format, self.schema).selectExpr(
            *self.schema.names
        )

    def _declared(self, df: DataFrame) -> DataFrame:
        source_columns = set(self.schema.names) - (set(self.optional) - set(df.columns))
        return df.selectExpr(*_build_select_exprs(self.schema, source_columns))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self._declared(df)
        if self.partition_by and self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.format(self.file_format).options(**self.options)
        return writer.partitionBy(*self.partition_by)


class CsvTable(ParquetTable):
    """A directory of CSV files, each with one header line. Columns are matched by position.

    Empty strings are read back as null.
    """

    file_format = "csv"
    options = {**CSV_DIALECT, "header": "true", "multiLine": "true"}


class NullPreservingCsvTable(CsvTable):
    """A `CsvTable` that distinguishes nulls (unquoted empty fields) from empty strings (quoted)."""

    options = {**CsvTable.options, "lineSep": "\n"}
    # Spark reads an unquoted empty field as this sentinel and then as null. No real value matches it.
    read_options = {"nullValue": uuid.uuid4().hex}
