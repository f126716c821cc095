"""Sigma clipping: compute group means after iteratively removing outliers until none remain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import fits_broadcast
from rooftree.workspace import materialize

# Prevents equal values from being flagged as outliers because of floating-point error.
_TOLERANCE = 1e-9


def compute_sigma_clipped_means(
    df: DataFrame, group_col: str, value_col: str, sigmas: float
) -> DataFrame:
    """Return each group's `n_rows`, `n_kept`, clipped `mean` and `n_passes` that removed outliers.

    Each pass removes values more than `sigmas` standard deviations from the current mean. The
    remaining values always form a range, so the input is never rewritten: a pass is one aggregation
    over only the groups that still have outliers. `group_col` and `value_col` must not contain nulls.
    """
    x = F.col(value_col)
    threshold = F.col("deviation") * sigmas + _TOLERANCE
    has_outlier = (
        F.greatest(F.col("mean") - F.col("low"), F.col("high") - F.col("mean"))
        > threshold
    )
    is_inlier = x.between(F.col("low"), F.col("high")) & (
        F.abs(x - F.col("mean")) <= threshold
    )
    stat_exprs = [
        F.count("*").alias("n_kept"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("deviation"),
        F.min(x).alias("low"),
        F.max(x).alias("high"),
    ]

    group_stats = df.groupBy(group_col).agg(
        F.count("*").alias("n_rows"), F.lit(0).alias("n_passes"), *stat_exprs
    )
    pass_stats = [materialize(group_stats)]
    # The number of groups never grows, so one broadcast size check covers all passes.
    can_broadcast = fits_broadcast(pass_stats[0])
    while not (unconverged := pass_stats[-1].where(has_outlier)).isEmpty():
        inliers = df.join(
            F.broadcast(unconverged) if can_broadcast else unconverged, group_col
        ).where(is_inlier)
        n_passes = F.lit(len(pass_stats)).alias("n_passes")
        pass_stats.append(
            materialize(inliers.groupBy(group_col, "n_rows").agg(n_passes, *stat_exprs))
        )
    converged = reduce(DataFrame.unionByName, pass_stats).where(~has_outlier)
    return converged.select(group_col, "n_rows", "n_kept", "n_passes", "mean")
