"""Log-linear models of a positive target, in which every factor has a multiplicative effect.

Spark aggregates the normal equations. Location effects have unbounded cardinality, so they are
eliminated exactly and stored as a table. Only one row per pair of terms is collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.models.factors import (
    Factors,
    get_categorical_inputs,
    get_numeric_inputs,
    fallback_to_prior,
    collect_distinct_labels,
)
from rooftree.schemas import DOUBLE, TEXT, build_schema
from rooftree.sources.lake import Lake
from rooftree.sources.tables import ParquetTable
from rooftree.workspace import materialize

INTERCEPT = "intercept"

# Shrinks weights and location effects, equivalent to this many extra rows with an effect of 0.
_L2_PENALTY = 1.0
# Cauchy loss scale: a row has half weight at this residual, and less as the residual grows.
_HALF_WEIGHT_ERROR = 0.35
_IRLS_ITERATIONS = 2
# Floating-point sums vary slightly with row order. Rounding keeps that noise out of predictions.
_LOG_DECIMALS = 4

_EFFECTS_SCHEMA = build_schema(term=TEXT, place=TEXT, effect=DOUBLE)


@dataclass(frozen=True)
class Model:
    """A fitted model: intercept, numeric and categorical `weights`, and an `effect` per `place`."""

    weights: Mapping[str, float]
    places: DataFrame


def fit(
    train_df: DataFrame, factors: Factors, target: Column, typical_value: float
) -> Model:
    """Fit an iteratively reweighted ridge regression. Outliers are downweighted, never dropped.

    Reweighting limits the influence of data entry errors. Exactly one factor must define `place`.
    If the training set is empty, every prediction is `typical_value`.
    """
    labelled = fallback_to_prior(
        train_df.withColumn("label", F.log(target / typical_value)), [0.0]
    )
    numeric = {INTERCEPT: F.lit(1.0), **get_numeric_inputs(factors)}
    categorical = get_categorical_inputs(factors)
    inputs = labelled.withColumns(categorical)
    terms = [*numeric, *collect_distinct_labels(inputs, list(categorical))]

    # Append the target as an extra term, so one cross-product table holds both X'X and X'y.
    term_to_index = {term: i for i, term in enumerate(terms)}
    category_indices = (
        _lookup_effect(term_to_index, name, F.col(name)).cast("int")
        for name in categorical
    )
    examples = materialize(
        inputs.select(
            _location_key(factors).alias("place"),
            F.array(
                *map(F.lit, range(len(numeric))), *category_indices, F.lit(len(terms))
            ).alias("term"),
            F.array(*numeric.values(), *[F.lit(1.0)] * len(categorical), "label").alias(
                "value"
            ),
        )
    )
    solution, location_effects = _solve_least_squares(
        examples.withColumn("weight", F.lit(1.0)), len(terms)
    )
    for _ in range(_IRLS_ITERATIONS):
        coefficients, n_entries = (
            _array_literal(solution),
            len(numeric) + len(categorical) + 1,
        )
        error = sum(
            coefficients[F.col("term")[i]] * F.col("value")[i] for i in range(n_entries)
        )
        sample_weight = 1 / (1 + ((error + F.col("effect")) / _HALF_WEIGHT_ERROR) ** 2)
        weighted = examples.join(location_effects, "place").withColumn(
            "weight", sample_weight
        )
        solution, location_effects = _solve_least_squares(weighted, len(terms))

    weights = dict(zip(terms, solution))
    return Model(
        weights | {INTERCEPT: weights[INTERCEPT] + math.log(typical_value)},
        location_effects,
    )


def add_factor_terms(model: Model, df: DataFrame, factors: Factors) -> DataFrame:
    """Add a `<factor>_term` column per factor. The terms and intercept sum to the log prediction.

    Categories and locations not seen in training contribute zero.
    """
    terms = {}
    for name, factor in factors.items():
        numeric, categorical = get_numeric_inputs(
            {name: factor}
        ), get_categorical_inputs({name: factor})
        contributions = [value * model.weights[key] for key, value in numeric.items()]
        contributions += [
            _lookup_effect(model.weights, key, value)
            for key, value in categorical.items()
        ]
        contributions += [] if factor.place is None else [F.zeroifnull("_effect")]
        terms[f"{name}_term"] = sum(contributions, F.lit(0.0))
    location_effects = model.places.toDF("_place", "_effect")
    joined = df.join(
        location_effects, _location_key(factors) == F.col("_place"), "left"
    )
    return joined.withColumns(terms).drop(*location_effects.columns)


def add_prediction(
    model: Model, df: DataFrame, factors: Factors, name: str
) -> DataFrame:
    """Add the model's prediction as the column `name`."""
    log_prediction = sum(
        (F.col(f"{factor}_term") for factor in factors), model.weights[INTERCEPT]
    )
    prediction = F.exp(F.round(log_prediction, _LOG_DECIMALS))
    return add_factor_terms(model, df, factors).select(
        *df.columns, prediction.alias(name)
    )


def save(lake: Lake, name: str, model: Model) -> None:
    """Save the weights and location effects as one table, overwriting any previous version."""
    weights = lake.spark.tvf.explode(_map_literal(model.weights)).toDF("term", "effect")
    _get_effects_table(lake, name).overwrite(
        weights.unionByName(model.places, allowMissingColumns=True)
    )


def load(lake: Lake, name: str) -> Model:
    """Load a stored model."""
    effects = _get_effects_table(lake, name).read()
    weights = dict(effects.dropna(subset="term").select("term", "effect").collect())
    if not weights:
        raise FileNotFoundError(f"no model {name} is stored in {lake.root}")
    return Model(weights, effects.dropna(subset="place").select("place", "effect"))


def errors(
    scored: DataFrame, prediction_col: str, actual_col: str
) -> dict[str, float | None]:
    """Return the count, median and p90 of absolute log errors where the actual value is known."""
    error = F.abs(F.log(F.col(prediction_col) / F.col(actual_col)))
    metrics = scored.agg(
        F.count(error).alias("n_checked"),
        F.percentile_approx(error, 0.5).alias("median_log_error"),
        F.percentile_approx(error, 0.9).alias("p90_log_error"),
    )
    return metrics.first().asDict()


def _solve_least_squares(
    examples: DataFrame, n_terms: int
) -> tuple[list[float], DataFrame]:
    """Return the coefficients, with a trailing -1 for the target, and the location effects."""
    entries = examples.select(
        "place", "weight", F.inline(F.arrays_zip("term", "value"))
    )
    sums = entries.groupBy("place", "term").agg(
        F.sum(entries.weight * entries.value).alias("value")
    )
    total_weight = F.max(F.when(F.col("term") == 0, F.col("value"))) + _L2_PENALTY
    # Eliminate each location by subtracting the outer product of its sums over its total weight.
    location_sums = materialize(
        sums.groupBy("place")
        .agg(
            (-1 / total_weight).alias("weight"),
            F.collect_list(F.struct("term", "value")).alias("sums"),
        )
        .select("place", "weight", "sums.term", "sums.value")
    )
    combined = examples.select(*location_sums.columns).union(location_sums)
    combined = combined.select("weight", F.arrays_zip("term", "value").alias("cells"))
    cross_products = (
        combined.select("*", F.inline("cells").alias("row", "left"))
        .select("weight", "row", "left", F.inline("cells").alias("column", "right"))
        .where(F.col("row") <= F.col("column"))
        .groupBy("row", "column")
        .agg(F.sum(F.col("weight") * F.col("left") * F.col("right")))
    )
    row_idx, col_idx, totals = (
        column.to_numpy() for column in cross_products.toArrow().columns
    )
    equations = np.zeros((n_terms + 1, n_terms + 1))
    equations[row_idx, col_idx] = equations[col_idx, row_idx] = totals
    penalty = np.diag([0.0] + [_L2_PENALTY] * (n_terms - 1))
    solution = [
        *np.linalg.solve(equations[:-1, :-1] + penalty, equations[:-1, -1]).tolist(),
        -1.0,
    ]

    contributions = F.zip_with(
        "term", "value", lambda term, value: _array_literal(solution)[term] * value
    )
    error_sum = F.aggregate(contributions, F.lit(0.0), lambda acc, x: acc + x)
    return solution, location_sums.select(
        "place", (error_sum * F.col("weight")).alias("effect")
    )


def _location_key(factors: Factors) -> Column:
    (location,) = (
        factor.place for factor in factors.values() if factor.place is not None
    )
    return F.coalesce(location, F.lit(""))


def _lookup_effect(effects: Mapping[str, float], feature: str, value: Column) -> Column:
    feature_effects = {
        term: effect
        for term, effect in effects.items()
        if term.partition("=")[0] == feature
    }
    return F.zeroifnull(F.try_element_at(_map_literal(feature_effects), value))


def _array_literal(values: list[float]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<double>")


def _map_literal(mapping: Mapping[str, float]) -> Column:
    return F.from_json(F.lit(json.dumps(mapping)), "map<string, double>")


def _get_effects_table(lake: Lake, name: str) -> ParquetTable:
    return lake.table(f"models/{name}/effects", _EFFECTS_SCHEMA)
