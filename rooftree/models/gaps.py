"""Impute two commonly missing listing fields: floor area and property type.

Both models train on properties that have a known value and were listed before a cutoff date. They
score all remaining properties, and those with a known value serve as the holdout set.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.addresses import tokenize
from rooftree.functions.listings import known_type, listed_before
from rooftree.models import factors, loglinear
from rooftree.models.store import report_metrics, save_model
from rooftree.plans.staging import get_latest_landed
from rooftree.sources.lake import Lake
from rooftree.workspace import materialize

SIZE_MODEL = "missing_size"
TYPE_MODEL = "missing_type"

_NUM_HASH_BUCKETS = 2**14
_NAIVE_BAYES_SMOOTHING = 0.05


def estimate_sizes(lake: Lake, listings: DataFrame, listed_from: date) -> DataFrame:
    """Estimate floor area from rooms, type, tenure and price, controlling for postcode district."""
    columns = (
        "outcode",
        "price",
        "property_type",
        "bedrooms",
        "bathrooms",
        "tenure_type",
    )
    target = F.col("known_size_sqm")
    properties = materialize(
        get_latest_landed(listings, "size_sqm", "lease_length_years", *columns)
        .withColumn("known_size_sqm", F.when(F.col("size_sqm") > 0, F.col("size_sqm")))
        .drop("size_sqm")
    )
    is_training = target.isNotNull() & listed_before(listed_from)

    model = loglinear.fit(
        properties.where(is_training), build_size_factors(), target, factors.TYPICAL_SQM
    )
    loglinear.save(lake, SIZE_MODEL, model)
    inference_df = properties.where(~is_training)
    scored = loglinear.add_prediction(
        model, inference_df, build_size_factors(), "estimated_size_sqm"
    )
    scored = materialize(scored.select("id", target, "estimated_size_sqm"))
    report_metrics(
        lake,
        SIZE_MODEL,
        loglinear.errors(scored, "estimated_size_sqm", "known_size_sqm"),
    )
    return scored


def build_size_factors() -> factors.Factors:
    """Build the input factors for the size model."""
    log_price = factors.log_price()
    return {
        "rooms": factors.rooms_factor(),
        "type": factors.property_type(),
        "lease": factors.lease_factor(),
        "price": factors.Factor(
            [log_price], [factors.log_bucket(log_price)], F.upper("outcode")
        ),
    }


def infer_types(lake: Lake, listings: DataFrame, listed_from: date) -> DataFrame:
    """Infer the property type with naive Bayes on description tokens, rooms, size and tenure.

    The prediction is always a type seen in training, and is null only if the training set is empty.
    """
    columns = (
        "property_type",
        "size_sqm",
        "bedrooms",
        "bathrooms",
        "tenure_type",
        "description",
    )
    target = known_type()
    properties = get_latest_landed(listings, *columns).select(
        "id",
        target.alias("known_type"),
        (target.isNotNull() & listed_before(listed_from)).alias("is_training"),
        build_type_tokens().alias("clues"),
    )
    hashing_tf = HashingTF(
        inputCol="clues",
        outputCol="features",
        numFeatures=_NUM_HASH_BUCKETS,
        binary=True,
    )
    properties = materialize(hashing_tf.transform(properties).drop("clues"))
    train_df = properties.where("is_training")
    inference_df = properties.where("NOT is_training")

    if train_df.isEmpty():
        scored = inference_df.withColumn("predicted_type", F.lit(None).cast("string"))
    else:
        classifier = _fit_type_classifier(train_df)
        save_model(lake, TYPE_MODEL, PipelineModel([hashing_tf, *classifier.stages]))
        scored = classifier.transform(inference_df)
    scored = materialize(scored.select("id", "known_type", "predicted_type"))

    is_correct = (F.col("known_type") == F.col("predicted_type")).cast("int")
    metrics = scored.agg(
        F.count(is_correct).alias("n_checked"), F.avg(is_correct).alias("accuracy")
    )
    report_metrics(lake, TYPE_MODEL, metrics.first().asDict())
    return scored


def build_type_tokens() -> Column:
    """Build the type model's input tokens from listing attributes and all description words."""
    attributes = {
        "bedrooms": F.col("bedrooms"),
        "bathrooms": F.col("bathrooms"),
        "size": F.round(factors.log_size() * 3).cast("int"),
        "tenure": F.lower("tenure_type"),
    }
    attribute_tokens = [
        F.format_string(f"#{name}=%s", value) for name, value in attributes.items()
    ]
    return F.concat(
        F.array(*attribute_tokens), tokenize(F.coalesce("description", F.lit("")))
    )


def _fit_type_classifier(train_df: DataFrame) -> PipelineModel:
    labels = factors.collect_distinct_labels(train_df, ["known_type"])
    indexed = StringIndexerModel.from_labels(labels, "known_type", "label").transform(
        train_df
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=labels
    )
    return PipelineModel(
        [NaiveBayes(smoothing=_NAIVE_BAYES_SMOOTHING).fit(indexed), label_decoder]
    )
