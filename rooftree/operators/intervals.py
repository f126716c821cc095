"""Event counts per interval, computed with a sweep line instead of a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.ordered import add_running_total
from rooftree.workspace import materialize

# Equal timestamps sort as interval start, event, interval end, so both bounds are inclusive.
_OPENS, _HAPPENS, _CLOSES = range(3)


def count_events_in_intervals(
    intervals: DataFrame, events: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return `start`, `n_events` (through `end`) and `first_event` per group and interval `id`.

    `events` must have an `id` and a time `at`. Interval endpoints and events are merged into one
    timeline with a running event count; an interval's count is the difference between the counts
    at its endpoints. The cost is linear even when a group has many intervals and many events.
    """
    endpoints = F.stack(F.lit(2), "start", F.lit(_OPENS), "end", F.lit(_CLOSES)).alias(
        "at", "kind"
    )
    timeline = (
        intervals.select(*group_cols, "id", endpoints)
        .unionByName(
            events.select(*group_cols, "id", "at", F.lit(_HAPPENS).alias("kind"))
        )
        .withColumn("is_event", (F.col("kind") == _HAPPENS).cast("int"))
    )
    running_counts = materialize(
        add_running_total(timeline, group_cols, ["at", "kind", "id"], "is_event")
    )

    interval_counts = (
        running_counts.where(F.col("kind") != _HAPPENS)
        .groupBy(*group_cols, "id")
        .agg(
            F.min("at").alias("start"),
            (F.max("total_before") - F.min("total_before")).alias("n_events"),
            F.min("total_before").alias("total_before"),
        )
    )
    next_events = running_counts.where(F.col("kind") == _HAPPENS).select(
        *group_cols, "total_before", F.col("id").alias("next_event")
    )
    first_event = F.when(F.col("n_events") > 0, F.col("next_event"))
    return interval_counts.join(
        next_events, [*group_cols, "total_before"], "left"
    ).select(*group_cols, "id", "start", "n_events", first_event.alias("first_event"))
