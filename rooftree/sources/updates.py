"""Idempotent updates to date-partitioned tables, safe to retry after a failure at any point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.increments import diff_snapshots, filter_new_rows
from rooftree.sources.tables import ParquetTable, get_distinct_dates
from rooftree.workspace import materialize


def find_new_rows(
    table: ParquetTable, df: DataFrame, keys: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Return the rows whose key is not in `table`. The key must determine the partition date.

    `df` is computed once, and only the key columns of its date partitions are listed and read, so
    the cost scales with the batch rather than the table's history. See `filter_new_rows` for
    `strict`, which has to scan every partition.
    """
    if not table.exists():
        return df
    if strict:
        return filter_new_rows(df, table.read(), keys, strict=True)
    df = materialize(df)
    return filter_new_rows(
        df, table.read_days(get_distinct_dates(df, table.partition_by[0])), keys
    )


def append_new_rows(
    table: ParquetTable, df: DataFrame, keys: Sequence[str], *, strict: bool = False
) -> None:
    """Append the rows returned by `find_new_rows`, creating the table if it does not exist."""
    table.append(find_new_rows(table, df, keys, strict=strict))


def merge_into(table: ParquetTable, source_df: DataFrame, key: str) -> DataFrame:
    """Insert, update and delete rows so that `table` matches `source_df`, and return the changes.

    Only the affected date partitions are rewritten. After an interruption, the next merge applies
    the remaining differences.
    """
    (date_column,) = table.partition_by
    source_df = source_df.select(*table.schema.names)
    changes = materialize(diff_snapshots(table.read(), source_df, key))
    affected_rows = changes.select(F.inline(F.array_compact(F.array("old", "new"))))
    table.replace_days(source_df, get_distinct_dates(affected_rows, date_column))
    return changes
