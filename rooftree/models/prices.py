"""Train the asking-price model, score new listings and explain its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.listings import listed_before
from rooftree.models import factors, loglinear
from rooftree.models.store import report_metrics
from rooftree.plans.staging import get_latest_matched
from rooftree.sources.lake import Lake
from rooftree.workspace import materialize

MODEL_NAME = "asking_price"

_COLUMNS = (
    "price",
    "borough",
    "outcode",
    "property_type",
    "size_sqm",
    "bedrooms",
    "bathrooms",
    "tenure_type",
    "lease_length_years",
    "distance_from_nearest_station_miles",
)


def _build_factors() -> factors.Factors:
    return {
        "size": factors.size_factor(),
        "location": factors.location_factor(),
        "stations": factors.stations(),
        "lease": factors.lease_factor(),
        "rooms": factors.rooms_factor(),
        "type": factors.property_type(),
    }


def get_priced_properties(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the model's input columns for each property's latest listing, if its price is positive."""
    return materialize(
        get_latest_matched(listings, lookup, *_COLUMNS).where(F.col("price") > 0)
    )


def train(lake: Lake, properties: DataFrame, listed_from: date) -> loglinear.Model:
    """Train on properties listed before `listed_from`, save the model and report holdout error."""
    is_training = listed_before(listed_from)
    train_df = properties.where(is_training)
    model = loglinear.fit(
        train_df, _build_factors(), F.col("price"), factors.TYPICAL_PRICE
    )
    loglinear.save(lake, MODEL_NAME, model)
    holdout_df = predict(model, properties.where(~is_training))
    report_metrics(
        lake, MODEL_NAME, loglinear.errors(holdout_df, "predicted_price", "price")
    )
    return model


def load(lake: Lake) -> loglinear.Model:
    """Load the most recently trained model from the lake."""
    return loglinear.load(lake, MODEL_NAME)


def predict(model: loglinear.Model, properties: DataFrame) -> DataFrame:
    """Add `predicted_price` to staged listings. The `price` column is not used as an input."""
    return loglinear.add_prediction(
        model, properties, _build_factors(), "predicted_price"
    )


def explain(model: loglinear.Model, properties: DataFrame) -> DataFrame:
    """Decompose `estimated_price` into `baseline_price` and a `<factor>_effect` per factor, in pounds.

    The baseline is the prediction for a property that is average in every factor. Factors are
    multiplicative, so the difference from the baseline is allocated in proportion to their log
    effects. The contributions sum exactly to that difference and are independent of factor order.
    """
    factor_names = list(_build_factors())
    terms = loglinear.add_factor_terms(model, properties, _build_factors())
    terms = materialize(
        terms.select("id", "price", *(f"{name}_term" for name in factor_names))
    )
    term_means = terms.agg(
        *(F.zeroifnull(F.avg(f"{name}_term")) for name in factor_names)
    ).first()
    log_effects = {
        name: F.col(f"{name}_term") - mean
        for name, mean in zip(factor_names, term_means)
    }

    baseline = F.exp(F.lit(model.weights[loglinear.INTERCEPT] + sum(term_means)))
    log_ratio = sum(log_effects.values(), F.lit(0.0))
    pounds_per_log_unit = baseline * F.coalesce(
        F.try_divide(F.expm1(log_ratio), log_ratio), F.lit(1.0)
    )
    magnitudes = [
        F.struct(F.abs(effect).alias("strength"), F.lit(name).alias("factor"))
        for name, effect in log_effects.items()
    ]
    return terms.select(
        "id",
        "price",
        (baseline * F.exp(log_ratio)).alias("estimated_price"),
        baseline.alias("baseline_price"),
        *(
            (effect * pounds_per_log_unit).alias(f"{name}_effect")
            for name, effect in log_effects.items()
        ),
        F.greatest(*magnitudes)["factor"].alias("main_factor"),
    )
