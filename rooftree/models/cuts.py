"""Predict the probability of a price cut soon after a property is first observed."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.models import factors
from rooftree.models.store import report_metrics, save_model
from rooftree.operators.ranking import RowOrdering, deduplicate_by_key
from rooftree.plans.staging import get_tie_breakers
from rooftree.reports.changes import find_first_cuts
from rooftree.sources.lake import Lake
from rooftree.workspace import materialize

MODEL_NAME = "price_cut_risk"
HORIZON_DAYS = 45

_COLUMNS = (
    "price",
    "property_type",
    "size_sqm",
    "bedrooms",
    "tenure_type",
    "lease_length_years",
)
_PRIOR_LABELS = [0.0, 1.0]
# Floating-point sums vary slightly with row order. Rounding keeps that noise out of the scores.
_PROBABILITY_DECIMALS = 5


def _build_factors() -> factors.Factors:
    # Log price per square metre, squashed with tanh to limit the effect of outliers.
    scaled_price_per_sqm = F.tanh(factors.log_price() - factors.log_size())
    return {
        "type": factors.property_type(),
        "lease": factors.lease_factor(),
        "bedrooms": factors.Factor(labels=[F.col("bedrooms")]),
        "dearness": factors.Factor([scaled_price_per_sqm]),
    }


def _add_model_inputs(df: DataFrame) -> DataFrame:
    labels = F.array(*factors.get_categorical_inputs(_build_factors()).values())
    return df.withColumns(
        {**factors.get_numeric_inputs(_build_factors()), "labels": labels}
    )


def _fit_encoders(training: DataFrame) -> list[Transformer]:
    """Build stages that assemble `features` from numeric inputs and one-hot training categories."""
    labels = factors.get_categorical_inputs(_build_factors())
    vocabulary = factors.collect_distinct_labels(
        training.withColumns(labels), list(labels)
    )
    feature_cols = [*factors.get_numeric_inputs(_build_factors()), "one_hot"]
    return [
        CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="labels", outputCol="one_hot"
        ),
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
    ]


def label_first_observations(listings: DataFrame) -> DataFrame:
    """Return each property's first row with `first_seen` and whether it `was_cut` in the horizon.

    `was_cut` is null until the daily files cover the whole horizon, even after an early cut.
    Otherwise the newest properties would contribute only positive labels.
    """
    earliest_first = RowOrdering(
        least=["ingest_date", "price", *get_tie_breakers(_COLUMNS)]
    )
    horizon_end = F.date_add("first_seen", HORIZON_DAYS)
    has_full_horizon = horizon_end <= listings.agg(F.max("ingest_date")).scalar()
    was_cut = F.when(
        has_full_horizon, (F.col("cut_on") <= horizon_end).eqNullSafe(True)
    )
    return materialize(
        deduplicate_by_key(listings, ["id"], earliest_first)
        .join(find_first_cuts(listings), "id")
        .select("id", "first_seen", was_cut.alias("was_cut"), *_COLUMNS)
    )


def train(lake: Lake, observations: DataFrame, split_date: date) -> PipelineModel:
    """Fit on properties first seen before `split_date`, save the model and report test metrics."""
    labelled = observations.dropna(subset="was_cut").withColumn(
        "label", F.col("was_cut").cast("double")
    )
    is_training = F.col("first_seen") < split_date
    training = _add_model_inputs(
        factors.fallback_to_prior(labelled.where(is_training), _PRIOR_LABELS)
    )
    regression = LogisticRegression(family="binomial", regParam=0.01, tol=1e-5)
    model = Pipeline(stages=[*_fit_encoders(training), regression]).fit(training)
    save_model(lake, MODEL_NAME, model)
    report_metrics(
        lake, MODEL_NAME, _compute_metrics(predict(model, labelled.where(~is_training)))
    )
    return model


def predict(model: PipelineModel, observations: DataFrame) -> DataFrame:
    """Add `cut_probability`, using only each property's first observation."""
    probability = F.round(
        vector_to_array(F.col("probability"))[1], _PROBABILITY_DECIMALS
    )
    scored = model.transform(_add_model_inputs(observations))
    return scored.select(*observations.columns, probability.alias("cut_probability"))


def _compute_metrics(scored: DataFrame) -> dict[str, float | None]:
    scored = materialize(scored.select("label", "cut_probability"))
    metrics = scored.agg(
        F.count("*").alias("n_checked"),
        F.avg("label").alias("share_cut"),
        F.avg("cut_probability").alias("mean_probability"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="cut_probability")
    auc = evaluator.evaluate(scored) if metrics.n_checked else None
    return {**metrics.asDict(), "area_under_roc": auc}
