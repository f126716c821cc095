"""Crash-safe small-file compaction for date-partitioned tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.sources import folders
from rooftree.sources.tables import (
    Days,
    ParquetTable,
    get_distinct_dates,
    build_date_filter,
)
from rooftree.workspace import materialize

ROWS_PER_FILE = 2_000_000


class CompactableTable(ParquetTable):
    """A date-partitioned table with consistent reads before, during and after `compact`.

    Every partition write first completes any interrupted compaction.
    """

    @property
    def files(self) -> ParquetTable:
        """The underlying Parquet table, ignoring any compaction in progress."""
        return ParquetTable(self.spark, self.home, self.schema, self.partition_by)

    def read(self) -> DataFrame:
        return self._stored()

    def read_days(self, dates: Days) -> DataFrame:
        return self._stored(dates)

    def append(self, df: DataFrame) -> None:
        self.settle()
        self.files.append(df)

    def replace_partitions(self, df: DataFrame) -> None:
        self.settle()
        self.files.replace_partitions(df)

    def replace_days(
        self, df: DataFrame, dates: Days, column: str | None = None
    ) -> None:
        # A partition that needs truncating may have no directory until compaction completes.
        self.settle()
        super().replace_days(df, dates, column)

    def file_counts(self) -> DataFrame:
        """Count the non-empty files (`n_files`) and rows (`n_stored`) in each partition."""
        (date_col,) = self.partition_by
        row_files_df = self.files.read().select(
            date_col, F.input_file_name().alias("file")
        )
        return materialize(
            row_files_df.groupBy(date_col).agg(
                F.count_distinct("file").alias("n_files"),
                F.count("*").alias("n_stored"),
            )
        )

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> set[date | None]:
        """Rewrite partitions that have more files than needed and return their dates.

        The data is unchanged. Rows are first copied to a staging table, which serves reads until
        the partitions are replaced, so an interruption never loses or duplicates rows.
        """
        self.settle()
        (date_col,) = self.partition_by
        counts_df = self.file_counts()
        dates = get_distinct_dates(
            counts_df.where(
                counts_df.n_files > F.ceil(counts_df.n_stored / rows_per_file)
            ),
            date_col,
        )
        if dates:
            step = self._compaction_step() + 1
            staging_table = self._spare_of(step)
            staging_table.overwrite(self._stored(dates))
            folders.create_marker(self.spark, f"{self.path}/_compactions/{step}")
            self.settle(rows_per_file)
            folders.remove(self.spark, staging_table.path)
        return dates

    def settle(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Complete any pending compaction whose rows are already staged."""
        if not (staging_table := self._spare()):
            return
        (date_col,) = self.partition_by
        staged_df = staging_table.read()
        # Safe to broadcast: there is only one row per date.
        counts_df = F.broadcast(
            staged_df.groupBy(F.col(date_col).alias("_day")).count()
        )
        file_index = F.pmod(
            F.xxhash64(*staged_df.columns), F.ceil(F.col("count") / rows_per_file)
        )
        repartitioned_df = staged_df.join(
            counts_df, F.equal_null(date_col, "_day")
        ).repartition(date_col, file_index)
        replace(self.files, rebalance=False).replace_partitions(repartitioned_df)
        folders.create_marker(
            self.spark, f"{self.path}/_compactions/{self._compaction_step() + 1}"
        )

    def _stored(self, dates: Days | None = None) -> DataFrame:
        (date_col,) = self.partition_by
        df = self.files.read() if dates is None else self.files.read_days(dates)
        if not (staging_table := self._spare()):
            return df
        staged_df = (
            staging_table.read()
            if dates is None
            else staging_table.read().where(build_date_filter(date_col, dates))
        )
        is_staged = build_date_filter(
            date_col, get_distinct_dates(staged_df, date_col)
        ).eqNullSafe(True)
        return df.where(~is_staged).unionByName(staged_df)

    def _compaction_step(self) -> int:
        """Return the latest step number, which is odd while partitions are being replaced."""
        return folders.get_max_numeric_name(self.spark, f"{self.path}/_compactions")

    def _spare(self) -> ParquetTable | None:
        step = self._compaction_step()
        return self._spare_of(step) if step % 2 else None

    def _spare_of(self, step: int) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.path}/_compactions/rows-{step}", self.files.schema
        )
