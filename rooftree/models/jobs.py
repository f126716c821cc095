"""Model jobs that read a directory of input tables. Fitted models are stored in a scratch lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.listings import listed_before
from rooftree.models import cuts, effects, gaps, index, prices, segments
from rooftree.sources.inputs import read_listings_and_lookup, read_listings
from rooftree.sources.lake import Lake

# Models are trained on listings before these cutoff dates and evaluated on the later ones.
LISTED_FROM = date(2024, 6, 1)
SEEN_FROM = date(2024, 4, 1)


def asking_price_model(
    spark: SparkSession, data_dir: str, listed_from: date = LISTED_FROM
) -> DataFrame:
    """Train on earlier listings and predict an asking price for each newer property.

    A price far from its prediction indicates a bargain, overpricing or a data entry error.
    """
    properties = prices.get_priced_properties(
        *read_listings_and_lookup(spark, data_dir)
    )
    model = prices.train(Lake.scratch(spark), properties, listed_from)
    holdout_df = properties.where(~listed_before(listed_from))
    return prices.predict(model, holdout_df).select("id", "price", "predicted_price")


def price_explanations(
    spark: SparkSession, data_dir: str, listed_from: date = LISTED_FROM
) -> DataFrame:
    """Break down each property's estimated price in pounds by factor, such as size or location.

    Users trust an estimate more when they can see which factors raised or lowered it.
    """
    properties = prices.get_priced_properties(
        *read_listings_and_lookup(spark, data_dir)
    )
    return prices.explain(
        prices.train(Lake.scratch(spark), properties, listed_from), properties
    )


def price_cut_risk(
    spark: SparkSession, data_dir: str, seen_from: date = SEEN_FROM
) -> DataFrame:
    """Predict from each newer property's first observation whether its price is cut within 45 days.

    This shows buyers where waiting or making a lower offer is likely to pay off.
    """
    observations = cuts.label_first_observations(read_listings(spark, data_dir))
    model = cuts.train(Lake.scratch(spark), observations, seen_from)
    holdout_df = observations.where(F.col("first_seen") >= seen_from)
    return cuts.predict(model, holdout_df).select(
        "id", "first_seen", "was_cut", "cut_probability"
    )


def missing_size_model(
    spark: SparkSession, data_dir: str, listed_from: date = LISTED_FROM
) -> DataFrame:
    """Impute missing floor areas.

    Many listings have no size and would otherwise be excluded from reports based on floor area.
    """
    return gaps.estimate_sizes(
        Lake.scratch(spark), read_listings(spark, data_dir), listed_from
    )


def missing_type_model(
    spark: SparkSession, data_dir: str, listed_from: date = LISTED_FROM
) -> DataFrame:
    """Impute missing property types.

    The description usually indicates the type, so these properties need not be classed as unknown.
    """
    return gaps.infer_types(
        Lake.scratch(spark), read_listings(spark, data_dir), listed_from
    )


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the properties into eight market segments.

    Segments group properties that compete for the same buyers, regardless of borough.
    """
    return segments.segment_market(Lake.scratch(spark), read_listings(spark, data_dir))


def station_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's price level, controlling for the local property mix.

    A station surrounded by large houses looks expensive on the dashboard even if its location is not.
    """
    return effects.fit_station_price_factors(read_listings(spark, data_dir))


def price_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how size, rooms, station distance and tenure each affect price.

    Single-feature charts confound a feature's effect with those of correlated features.
    """
    return effects.fit_price_coefficients(*read_listings_and_lookup(spark, data_dir))


def repeat_listing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly price index from properties that were listed in several months.

    A median also shifts with the property mix, whereas this index reflects only price changes.
    """
    return index.fit_price_index(read_listings(spark, data_dir))
