"""Top-N selection and deduplication per group, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowOrdering:
    """A sort order: the `latest` date columns descending, then the `least` columns ascending.

    Nulls always sort last.
    """

    latest: Sequence[str] = ()
    least: Sequence[str] = ()

    def order(self) -> list[Column]:
        return [
            *map(F.desc_nulls_last, self.latest),
            *map(F.asc_nulls_last, self.least),
        ]

    def best(self, *columns: str) -> Column:
        """Aggregate a group to its top row's `ranked` struct; usable alongside other aggregates."""
        return F.min(self.ranked(*columns))

    def ranked(self, *columns: str) -> Column:
        """Build a struct that sorts the top row first, with `least` and `columns` as fields."""
        sort_keys = {f"_age_{name}": -F.unix_date(name) for name in self.latest}
        sort_keys |= {name: F.col(name) for name in self.least}
        sort_fields = [
            field
            for name, value in sort_keys.items()
            for field in (value.isNull().alias(f"_lacks_{name}"), value.alias(name))
        ]
        return F.struct(
            *sort_fields, *(name for name in columns if name not in sort_keys)
        )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 as `rank_no`.

    Spark also applies the limit before the shuffle (`WindowGroupLimit`), so each task shuffles at
    most `n` rows per group regardless of skew.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= n)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], ordering: RowOrdering
) -> DataFrame:
    """Keep the first row for each key according to `ordering`."""
    return top_n_per_group(df, keys, ordering.order(), 1).drop("rank_no")
