"""Minimum-support filtering, which drops groups too small to be statistically meaningful."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import broadcast_if_small


def filter_by_min_support(df: DataFrame, key: str, min_support: int) -> DataFrame:
    """Keep the rows whose `key` is not null and occurs at least `min_support` times.

    `df` is scanned twice, to count and to filter, so a skewed key is never shuffled to one task.
    """
    frequent_keys = (
        df.groupBy(key).count().where(F.col("count") >= min_support).select(key)
    )
    return df.join(broadcast_if_small(frequent_keys), key, "left_semi").select(
        *df.columns
    )
