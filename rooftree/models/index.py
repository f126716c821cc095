"""A monthly asking-price index built from properties listed in more than one month.

Uses the repeat-sales method (Bailey, Muth and Nourse, 1963). Comparing each property only with
itself prevents changes in the property mix from being mistaken for price changes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.listings import date_listed

_TOLERANCE = 1e-13


def aggregate_month_pairs(listings: DataFrame) -> DataFrame:
    """Aggregate successive observations of each property by `earlier` and `later` month.

    `n_pairs` is the number of properties, and `log_change` is the sum of their log price ratios.
    """
    property_window = Window.partitionBy("id").orderBy("later")
    return (
        listings.withColumn("later", F.trunc(date_listed(), "month"))
        .where(F.col("later").isNotNull() & (F.col("price") > 0))
        .groupBy("id", "later")
        .agg(F.min("price").alias("price"))
        .withColumn("earlier", F.lag("later").over(property_window))
        .withColumn(
            "log_change", F.log(F.col("price") / F.lag("price").over(property_window))
        )
        .where(F.col("earlier").isNotNull())
        .groupBy("earlier", "later")
        .agg(F.count("*").alias("n_pairs"), F.sum("log_change").alias("log_change"))
    )


def fit_price_index(listings: DataFrame) -> DataFrame:
    """Return monthly `n_pairs` and a least-squares `price_index`, 100 in the month with most pairs.

    Months not linked by a chain of pairs cannot be compared, so each connected component has its
    own base month. Only month-pair aggregates are collected, so the date range bounds their size.
    """
    pairs = aggregate_month_pairs(listings).toArrow()
    endpoints = np.stack([pairs["earlier"].to_numpy(), pairs["later"].to_numpy()])
    months, month_indices = np.unique(endpoints, return_inverse=True)
    earlier, later = month_indices.reshape(endpoints.shape)
    weights = pairs["n_pairs"].to_numpy()

    n_pairs = np.bincount(earlier, weights, len(months)) + np.bincount(
        later, weights, len(months)
    )
    is_base = _find_base_months(earlier, later, n_pairs)
    log_levels = _fit_levels(
        earlier, later, weights, pairs["log_change"].to_numpy(), n_pairs, is_base
    )
    index = {
        "listing_month": months,
        "n_pairs": n_pairs.astype("int64"),
        "price_index": 100 * np.exp(log_levels),
    }
    return listings.sparkSession.createDataFrame(pa.table(index))


def _find_base_months(
    earlier: np.ndarray, later: np.ndarray, n_pairs: np.ndarray
) -> np.ndarray:
    """Flag the month with the most pairs in each connected component, taking the earliest on ties."""
    rank = np.argsort(np.argsort(-n_pairs, kind="stable"))
    min_rank = rank.copy()
    while (min_rank[earlier] != min_rank[later]).any():
        np.minimum.at(min_rank, earlier, min_rank[later])
        np.minimum.at(min_rank, later, min_rank[earlier])
    return min_rank == rank


def _fit_levels(
    earlier: np.ndarray,
    later: np.ndarray,
    weights: np.ndarray,
    log_changes: np.ndarray,
    n_pairs: np.ndarray,
    is_base: np.ndarray,
) -> np.ndarray:
    """Solve the normal equations by conjugate gradients, with the base months fixed at zero.

    The solver is matrix-free because mistyped years can spread listings over many centuries.
    """

    def sum_net_by_month(pair_values: np.ndarray) -> np.ndarray:
        incoming, outgoing = (
            np.bincount(idx, pair_values, len(is_base)) for idx in (later, earlier)
        )
        return np.where(is_base, 0.0, incoming - outgoing)

    log_levels = np.zeros(len(is_base))
    residual = sum_net_by_month(log_changes)
    direction = residual / n_pairs
    norm_sq = residual @ direction
    threshold = norm_sq * _TOLERANCE**2
    while norm_sq > threshold:
        matvec = sum_net_by_month(weights * (direction[later] - direction[earlier]))
        step_size = norm_sq / (direction @ matvec)
        log_levels += step_size * direction
        residual -= step_size * matvec
        norm_sq, prev_norm_sq = residual @ (residual / n_pairs), norm_sq
        direction = residual / n_pairs + (norm_sq / prev_norm_sq) * direction
    return log_levels
