"""Tests for the models: holdout accuracy, data leakage and persisted outputs."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from rooftree.models import effects, prices
from tests.support import builders as make

JUNE, APRIL = date(2024, 6, 1), date(2024, 4, 1)
STATION_DISTANCE_COLUMN = "distance_from_nearest_station_miles"


def median_log_error(estimates, actual):
    return np.median(np.abs(np.log(estimates / actual)))


def overwrite_recent_values(listings_df, column, value):
    """Replace non-null values of `column` with `value` for listings dated June or later."""
    should_overwrite = (F.col("listing_date") >= JUNE.isoformat()) & F.col(
        column
    ).isNotNull()
    return listings_df.withColumn(
        column, F.when(should_overwrite, value).otherwise(F.col(column))
    )


def test_recovers_synthetic_effects_per_property_type_bedroom_count_and_outcode(
    spark, lake
):
    rng = np.random.default_rng(0)
    type_effects = {
        "Terraced": 0.0,
        "Semi-Detached": 0.3,
        "Studio": -0.4,
        "End of Terrace": 0.1,
    }
    bedroom_effects = {4.0: 0.0, 8.0: 0.5, 11.0: 0.8}
    district_effects = rng.normal(0, 0.3, 2000)
    homes, true_prices = [], []
    for id, (property_type, bedrooms) in enumerate(
        rng.integers(0, [4, 3], (40_000, 2))
    ):
        property_type = list(type_effects)[property_type]
        bedrooms = list(bedroom_effects)[bedrooms]
        district = id % 2000
        true_prices.append(
            4e5
            * np.exp(
                type_effects[property_type]
                + bedroom_effects[bedrooms]
                + district_effects[district]
            )
        )
        # Deliberately turn about 2% of prices into outliers.
        price = int(true_prices[-1] * (10 if rng.random() < 0.02 else 1))
        fields = {"price": price, "property_type": property_type, "bedrooms": bedrooms}
        homes.append(make.listing(id, f"D{district} 1AA", **fields))
    extra_columns = {"borough": F.lit("Avermoor"), "date_listed": F.lit(make.DAY)}
    properties_df = (
        make.listings(*homes).repartition(4).withColumns(extra_columns).checkpoint()
    )

    predictions_pdf = (
        prices.explain(prices.train(lake, properties_df, JUNE), properties_df)
        .orderBy("id")
        .toPandas()
    )
    assert (
        np.quantile(np.abs(np.log(predictions_pdf.estimated_price / true_prices)), 0.99)
        < 0.06
    )
    median_effect_by_type = predictions_pdf.groupby(
        [home["property_type"] for home in homes]
    ).type_effect.median()
    assert list(median_effect_by_type.sort_values().index) == sorted(
        type_effects, key=type_effects.get
    )


@pytest.mark.usefixtures("spark")
def test_extreme_bathroom_count_does_not_distort_other_regression_coefficients():
    homes = [
        make.listing(size, size_sqm=size, price=100 * size**2) for size in range(30, 60)
    ]
    homes[3]["bathrooms"] = 1e9
    coefficients_df = effects.fit_price_coefficients(
        make.listings(*homes), make.lookup()
    )
    size_term = coefficients_df.where("term = 'log_size'").first()
    assert (size_term.coefficient, size_term.r_squared) == pytest.approx((2, 1))
