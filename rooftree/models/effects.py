"""Estimate the effects of stations and property features on price, controlling for other factors."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.listings import is_leasehold
from rooftree.operators.backfit import backfit
from rooftree.plans.staging import get_latest_landed, get_latest_matched


def fit_station_price_factors(
    listings: DataFrame, sweeps: int = 10, shrinkage: int = 5
) -> DataFrame:
    """Fit a price multiplier for each station, controlling for property type and bedrooms.

    `shrinkage` is a pseudo-count of average properties added to every station, which shrinks
    stations with few properties towards a factor of 1.
    """
    controls = ["property_type", "bedrooms"]
    latest = get_latest_landed(listings, "price", "nearest_station", *controls)
    properties = latest.where(F.col("price") > 0).dropna(
        subset=["nearest_station", *controls]
    )
    effects = backfit(
        properties,
        F.log("price"),
        "nearest_station",
        controls,
        sweeps=sweeps,
        shrinkage=shrinkage,
    )
    return effects.select(
        "nearest_station",
        F.col("n_rows").alias("n_properties"),
        F.exp("effect").alias("price_factor"),
    )


def fit_price_coefficients(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Regress log price on size, rooms, station distance and tenure by least squares.

    Each borough has its own intercept (fixed effects). This is equivalent to a within-borough
    regression, so the fit needs only one aggregation of covariances and a 5x5 linear solve.
    """
    distance_col = "distance_from_nearest_station_miles"
    variables = {
        "log_size": F.log("size_sqm"),
        "bedrooms": F.col("bedrooms"),
        "bathrooms": F.col("bathrooms"),
        "station_miles": F.col(distance_col),
        "leasehold": is_leasehold().eqNullSafe(True).cast("double"),
        "log_price": F.log("price"),
    }
    columns = (
        "price",
        "size_sqm",
        "bedrooms",
        "bathrooms",
        "tenure_type",
        distance_col,
        "borough",
    )
    properties = (
        get_latest_matched(listings, lookup, *columns)
        .select("borough", *(value.alias(name) for name, value in variables.items()))
        .dropna()
    )
    n_properties, within_ss, between_ss = _compute_sums_of_squares(
        properties, "borough", list(variables)
    )

    coefficients = _solve_normal_equations(within_ss[:-1, :-1], within_ss[:-1, -1])
    residual_ss = within_ss[-1, -1] - coefficients @ within_ss[:-1, -1]
    total_ss = within_ss[-1, -1] + between_ss
    coefficients_table = pa.table(
        {"term": list(variables)[:-1], "coefficient": coefficients}
    )
    return listings.sparkSession.createDataFrame(coefficients_table).withColumns(
        {
            "n_properties": F.lit(n_properties).cast("bigint"),
            "r_squared": 1
            - F.try_divide(F.lit(float(residual_ss)), F.lit(float(total_ss))),
        }
    )


def _solve_normal_equations(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Solve the normal equations with diagonal scaling, so extreme-valued terms do not dominate."""
    scale = np.sqrt(np.where(xtx.diagonal() > 0, xtx.diagonal(), 1))
    return np.linalg.lstsq(xtx / np.outer(scale, scale), xty / scale)[0] / scale


def _compute_sums_of_squares(
    df: DataFrame, group_col: str, columns: list[str]
) -> tuple[int, np.ndarray, float]:
    """Return the row count, within-group cross-products and between-group sum of squares.

    The between-group sum of squares covers only the last column.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    n, mean = F.col("n"), F.col("mean")
    n_rows, between_ss, *cross_products = (
        df.groupBy(group_col)
        .agg(
            F.count("*").alias("n"),
            F.avg(columns[-1]).alias("mean"),
            *(F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs),
        )
        .agg(
            F.sum(n),
            F.sum(n * mean**2) - F.sum(n * mean) ** 2 / F.sum(n),
            *(F.sum(n * F.col(f"c{i}_{j}")) for i, j in pairs),
        )
        .first()
    )
    within_ss = np.zeros((len(columns), len(columns)))
    for (i, j), product in zip(pairs, cross_products):
        within_ss[i, j] = within_ss[j, i] = product or 0.0
    return n_rows or 0, within_ss, between_ss or 0.0
