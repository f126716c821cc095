"""Change detection between an incoming batch and a stored table, for incremental loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import null_safe_semi_join, null_safe_anti_join


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `existing` (null-safe), keeping duplicates.

    `strict` uses SQL `NOT IN` semantics instead: return every row if `existing` is empty, no rows
    if any of its key columns contains a null, and otherwise only new rows with fully non-null
    keys. Spark would plan a literal `NOT IN` by broadcasting all of `existing`; this null check
    needs only a single flag from a scalar subquery.
    """
    new_rows = null_safe_anti_join(batch, existing.select(*keys).distinct())
    if not strict:
        return new_rows
    has_null_key = reduce(or_, (F.col(key).isNull() for key in keys))
    existing_has_null_key = existing.agg(F.bool_or(has_null_key)).scalar()
    return new_rows.where(
        existing_has_null_key.isNull() | ~(existing_has_null_key | has_null_key)
    )


def keep_first_arrivals(
    df: DataFrame, keys: Sequence[str], arrival_col: str
) -> DataFrame:
    """Return the rows with the earliest `arrival_col` for each key, including ties.

    This is a single-pass equivalent of appending `filter_new_rows` for each arrival in order.
    """
    return null_safe_semi_join(
        df, df.groupBy(*keys).agg(F.min(arrival_col).alias(arrival_col))
    )


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return one row per changed `key`, with its `action` and full `old` and `new` rows as structs.

    The action is insert, update or delete. The key must not be null.
    """
    before = old.select(key, F.struct(*new.columns).alias("old"))
    after = new.select(key, F.struct(*new.columns).alias("new"))
    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        before.join(after, key, "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(key, action.alias("action"), "old", "new")
    )
