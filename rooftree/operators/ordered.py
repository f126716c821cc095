"""Running totals, ranks and exact quantiles over groups of any size.

A window or `percentile` processes each group in a single task. These operators range-partition the
rows instead, so a large group spans many tasks and only per-partition subtotals are exchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.workspace import materialize


def add_running_total(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `total_before` (sum of `value_col` over the group's preceding rows) and `group_total`.

    Rows that tie on `group_cols` and `order_cols` stay in one task and are summed in
    nondeterministic order, so aggregate ties first. Null keys form their own group.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitions.
    partitioned = materialize(partitioned).withColumn("_group", F.struct(*group_cols))
    subtotal_keys = ["_range", "_group"]

    group_window = Window.partitionBy("_group")
    offsets = (
        partitioned.groupBy(*subtotal_keys)
        .agg(F.sum(value_col).alias("_own"))
        .select(
            *subtotal_keys,
            (F.sum("_own").over(group_window.orderBy("_range")) - F.col("_own")).alias(
                "_earlier"
            ),
            (F.sum("_own").over(group_window) - F.col("_own")).alias("_elsewhere"),
        )
        .where((F.col("_earlier") != 0) | (F.col("_elsewhere") != 0))
    )

    local_window = Window.partitionBy(*subtotal_keys).orderBy(*order_cols)
    local_running_total = F.sum(value_col).over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_total = F.sum(value_col).over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Safe to broadcast: only a partition's first and last groups can span other partitions, so
    # there are at most two offset rows per partition.
    return partitioned.join(F.broadcast(offsets), subtotal_keys, "left").select(
        *df.columns,
        (local_running_total - F.col(value_col) + F.zeroifnull("_earlier")).alias(
            "total_before"
        ),
        (local_total + F.zeroifnull("_elsewhere")).alias("group_total"),
    )


def compute_mean_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the 1-based `rank` of each distinct `value_col` per group, averaged over tied rows."""
    counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_rows"))
    rank = F.col("total_before") + (F.col("_rows") + 1) / 2
    return add_running_total(counts, group_cols, [value_col], "_rows").select(
        *group_cols, value_col, rank.alias("rank")
    )


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    means: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return `n_rows`, `n_values` (non-null count) and each named quantile of `value` per group.

    Quantile `p` is linearly interpolated at position `p * (n_values - 1)` of the sorted values,
    and is null if the group has no non-null values. `means` specifies averages to compute in the
    same pass, so that `df` is scanned only once.
    """
    means = means or {}
    partial_aggs = [
        agg_expr
        for name, column in means.items()
        for agg_expr in (
            F.sum(column.cast("double")).alias(f"_sum_{name}"),
            F.count(column).alias(f"_count_{name}"),
        )
    ]
    counts = (
        df.withColumn("_value", value.cast("double"))
        .groupBy(*group_cols, "_value")
        .agg(
            F.count("*").alias("_rows"),
            F.count("_value").alias("_values"),
            *partial_aggs,
        )
    )
    return (
        add_running_total(counts, group_cols, ["_value"], "_values")
        .groupBy(*group_cols)
        .agg(
            F.sum("_rows").alias("n_rows"),
            F.sum("_values").alias("n_values"),
            *(
                _interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            *(
                F.try_divide(F.sum(f"_sum_{name}"), F.sum(f"_count_{name}")).alias(name)
                for name in means
            ),
        )
    )


def _interpolate_quantile(probability: float) -> Column:
    position = (F.col("group_total") - 1) * probability

    def get_value_at(index: Column) -> Column:
        return F.max(F.when(F.col("total_before") <= index, F.col("_value")))

    lower = get_value_at(F.floor(position))
    upper = get_value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
