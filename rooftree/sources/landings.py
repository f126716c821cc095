"""The daily landing table and the commit log that builds and streams use to detect changes."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from rooftree.sources.journal import CommitLog
from rooftree.sources.naming import refresh_table
from rooftree.sources.tables import ParquetTable
from rooftree.sources.updates import find_new_rows


@dataclass(frozen=True, kw_only=True)
class DailyLandingTable(ParquetTable):
    """A table partitioned first by date that records each completed write in a commit log.

    Each `journal` entry lists the affected dates (`days`) and those with overwritten rows
    (`replaced`). If the table is registered as `catalog_name`, its catalog entry is refreshed.
    """

    catalog_name: str

    @property
    def journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.home}.landings")

    def overwrite(self, df: DataFrame) -> None:
        replaced_partitions = self._partitions_of(self.read())
        super().overwrite(df)
        self._announce(
            self._partitions_of(self.read()) | replaced_partitions, replaced_partitions
        )

    def append(self, df: DataFrame) -> None:
        affected_partitions = self._partitions_of(df)
        super().append(df)
        self._announce(affected_partitions, ())

    def replace_partitions(self, df: DataFrame) -> None:
        affected_partitions = self._partitions_of(df)
        dates = [
            date.fromisoformat(date_str)
            for date_str in _parse_partition_dates(affected_partitions)
        ]
        replaced_partitions = affected_partitions & self._stored_partitions(
            self.partition_by[0], dates
        )
        super().replace_partitions(df)
        self._announce(affected_partitions, replaced_partitions)

    def append_unseen(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose key is not already in the table.

        Every date in `df` is logged, because an earlier run may have written some of the rows and
        failed before updating the commit log.
        """
        super().append(find_new_rows(self, df, keys))
        self._announce(self._partitions_of(df), ())

    def _empty(self, partitions: Collection[str]) -> None:
        super()._empty(partitions)
        self._announce(partitions, partitions)

    def _announce(
        self, affected_partitions: Collection[str], replaced_partitions: Collection[str]
    ) -> None:
        if not affected_partitions:
            return
        self.journal.add(
            {
                "days": _parse_partition_dates(affected_partitions),
                "replaced": _parse_partition_dates(replaced_partitions),
            }
        )
        refresh_table(self, self.catalog_name)


def _parse_partition_dates(partitions: Collection[str]) -> list[str]:
    return sorted({partition.split("/")[0].split("=")[1] for partition in partitions})
