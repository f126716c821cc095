"""Property features used by the models, grouped into named factors.

Implausible values are not clipped or nulled. Amounts are log-transformed and paired with a bucket
whose effect is learned, so the models learn how to treat a size in square feet or a price of 1.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.listings import LONG_LEASE_YEARS

log = logging.getLogger(__name__)

TYPICAL_SQM = 75
TYPICAL_PRICE = 500_000

# Weights are solved on the driver. Exceeding this limit raises an error instead of merging labels.
MAX_LABELS = 4000


@dataclass(frozen=True)
class Factor:
    """A group of related features: numeric `numbers` (null is treated as 0) and categorical `labels`.

    Each value of a label, including null, has its own weight. `place` is a categorical feature of
    unbounded cardinality, whose effects are stored in a table.
    """

    numbers: Sequence[Column] = ()
    labels: Sequence[Column] = ()
    place: Column | None = None


Factors = Mapping[str, Factor]


def get_numeric_inputs(factors: Factors) -> dict[str, Column]:
    """Return the numeric features of all factors, keyed by names such as `size_number_0`."""
    return {
        f"{name}_number_{i}": F.zeroifnull(value.cast("double"))
        for name, factor in factors.items()
        for i, value in enumerate(factor.numbers)
    }


def get_categorical_inputs(factors: Factors) -> dict[str, Column]:
    """Return all factors' categorical features as non-null strings such as `type_label_0=flat`."""
    return {
        (key := f"{name}_label_{i}"): F.concat_ws("=", F.lit(key), value.cast("string"))
        for name, factor in factors.items()
        for i, value in enumerate(factor.labels)
    }


def collect_distinct_labels(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Collect the sorted distinct values of the given string columns."""
    label_rows = df.select(F.explode(F.array(*columns))).distinct().take(MAX_LABELS + 1)
    if len(label_rows) > MAX_LABELS:
        raise ValueError(
            f"{list(columns)} hold over {MAX_LABELS} values; clean them first"
        )
    return sorted(label for (label,) in label_rows)


def fallback_to_prior(train_df: DataFrame, prior_labels: list[float]) -> DataFrame:
    """Return `train_df` or, if it is empty, rows with `prior_labels` in `label` and nulls elsewhere."""
    if not train_df.isEmpty():
        return train_df
    log.warning(
        "there are no rows to learn from; the model will give every home the same answer"
    )
    prior_df = train_df.sparkSession.tvf.explode(F.lit(prior_labels)).toDF("label")
    return train_df.unionByName(prior_df, allowMissingColumns=True)


def log_size() -> Column:
    """Return the log ratio of floor area to `TYPICAL_SQM`, or null unless the area is positive."""
    return F.log(F.col("size_sqm") / TYPICAL_SQM)


def log_price() -> Column:
    """Return the log ratio of price to `TYPICAL_PRICE`, or null unless the price is positive."""
    return F.log(F.col("price") / TYPICAL_PRICE)


def log_bucket(log_value: Column) -> Column:
    """Return the bucket index of a log value. Each bucket spans a factor of about 1.65."""
    return F.floor(2 * log_value)


def size_factor() -> Factor:
    """Build the floor area features, falling back to bedroom count when the area is unknown."""
    return Factor(
        [log_size()],
        [log_bucket(log_size()), F.when(log_size().isNull(), F.col("bedrooms"))],
    )


def rooms_factor() -> Factor:
    """Build categorical features for the bedroom and bathroom counts."""
    return Factor(labels=[F.col("bedrooms"), F.col("bathrooms")])


def property_type() -> Factor:
    """Build a case-insensitive property type feature."""
    return Factor(labels=[F.lower("property_type")])


def lease_factor() -> Factor:
    """Build features for tenure and for the lease's shortfall from a long lease, in centuries."""
    years = F.col("lease_length_years")
    shortfall = F.when(
        (years > 0) & (years < LONG_LEASE_YEARS), (LONG_LEASE_YEARS - years) / 100
    )
    return Factor([shortfall, shortfall**2], [F.lower("tenure_type")])


def stations() -> Factor:
    """Build the nearest-station distance features, with a diminishing effect per extra mile."""
    miles = F.col("distance_from_nearest_station_miles")
    return Factor([F.asinh(miles), miles.isNull()])


def location_factor() -> Factor:
    """Build the borough and postcode district features."""
    return Factor(labels=[F.col("borough")], place=F.col("outcode"))
