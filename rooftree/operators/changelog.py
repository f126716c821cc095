"""Track the top-ranked row per key in a changelog, so that no batch has to rewrite all keys.

A row is inserted with `weight` 1 and retracted with -1 when a higher-ranked row supersedes it.
Counts over the current rows can therefore be computed by summing weights over the changelog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.operators.ranking import RowOrdering, deduplicate_by_key


def compute_changelog_entries(
    changelog: DataFrame, batch: DataFrame, key: str, ordering: RowOrdering
) -> DataFrame:
    """Return an insert for each new top-ranked row in `batch` and a retraction for any it replaces.

    `changelog` only needs to cover the batch's keys. A tie with the current row produces no entries.
    """
    existing = deduplicate_by_key(changelog.select(*batch.columns), [key], ordering)
    incoming = deduplicate_by_key(batch, [key], ordering)
    key_window = Window.partitionBy(key).orderBy(*ordering.order(), "weight")
    return (
        incoming.withColumn("weight", F.lit(1))
        .unionByName(existing.withColumn("weight", F.lit(-1)))
        .withColumn("_offer_wins", F.first("weight").over(key_window) > 0)
        .where("_offer_wins")
        .drop("_offer_wins")
    )


def get_current_rows(changelog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows that were inserted and not retracted. `columns` must include the key."""
    net_weights = changelog.groupBy(*columns).agg(F.sum("weight").alias("weight"))
    return net_weights.where(F.col("weight") > 0).drop("weight")
