"""Valuation reports: price outliers, typical local prices and comparables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.listings import price_per_sqm
from rooftree.operators.clipping import compute_sigma_clipped_means
from rooftree.operators.joins import broadcast_if_small
from rooftree.operators.ordered import compute_exact_quantiles
from rooftree.plans.staging import get_latest_landed, get_latest_matched
from rooftree.workspace import materialize


def _get_properties_with_size(
    listings_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    latest_df = get_latest_matched(
        listings_df, lookup_df, "price", "size_sqm", "borough"
    )
    sqm_prices_df = latest_df.select(
        "id", "borough", price_per_sqm().alias("price_per_sqm")
    ).dropna()
    return materialize(sqm_prices_df)


def find_sqm_price_outliers(
    listings_df: DataFrame,
    lookup_df: DataFrame,
    min_properties: int = 20,
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Find properties whose price per square metre is outside their borough's Tukey fences.

    The fences are `iqr_multiplier` interquartile ranges below Q1 and above Q3. Most outliers are
    mistyped prices or sizes in square feet. Boroughs with fewer than `min_properties` are skipped.
    """
    properties_df = _get_properties_with_size(listings_df, lookup_df)
    sqm_price = F.col("price_per_sqm")
    quartiles_df = compute_exact_quantiles(
        properties_df, ["borough"], sqm_price, {"q1": 0.25, "q3": 0.75}
    )
    eligible_boroughs_df = broadcast_if_small(
        quartiles_df.where(F.col("n_values") >= min_properties)
    )
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    side = F.when(sqm_price < F.col("q1") - margin, "low").when(
        sqm_price > F.col("q3") + margin, "high"
    )
    return (
        properties_df.join(eligible_boroughs_df, "borough")
        .select("id", "borough", "price_per_sqm", "q1", "q3", side.alias("side"))
        .where(F.col("side").isNotNull())
    )


def compute_trimmed_sqm_price(
    listings_df: DataFrame, lookup_df: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Compute each borough's geometric mean price per square metre after sigma clipping."""
    valid_df = _get_properties_with_size(listings_df, lookup_df).where(
        F.col("price_per_sqm") > 0
    )
    log_prices_df = valid_df.select(
        "borough", F.log("price_per_sqm").alias("log_price")
    )
    return compute_sigma_clipped_means(
        log_prices_df, "borough", "log_price", sigmas
    ).select(
        "borough",
        F.col("n_rows").alias("n_properties"),
        "n_kept",
        F.col("n_passes").alias("n_rounds"),
        F.exp("mean").alias("typical_price_per_sqm"),
    )


def compute_comparables(
    listings_df: DataFrame, days: int = 90, min_comparables: int = 5
) -> DataFrame:
    """Compare each property's price with the mean price of its comparables.

    Comparables share its outcode and bedroom count and were listed in the preceding `days` days.
    To avoid a pairwise self-join, the window runs over daily aggregates that are joined back to
    the properties, so its cost depends on the number of dates even in a high-volume outcode.
    """
    join_keys = ["outcode", "bedrooms", "day"]
    properties_df = materialize(
        get_latest_landed(listings_df, "price", "outcode", "bedrooms")
        .where(F.col("price") > 0)
        .select(
            "id",
            "price",
            "outcode",
            "bedrooms",
            F.unix_date("date_listed").alias("day"),
        )
        .dropna()
    )
    lookback_window = (
        Window.partitionBy("outcode", "bedrooms").orderBy("day").rangeBetween(-days, -1)
    )
    market_stats_df = (
        properties_df.groupBy(*join_keys)
        .agg(
            F.count("*").alias("n"), F.sum(F.col("price").cast("double")).alias("total")
        )
        .select(
            *join_keys,
            F.zeroifnull(F.sum("n").over(lookback_window)).alias("n_comparables"),
            F.sum("total").over(lookback_window).alias("total"),
        )
    )
    n_comparables = F.col("n_comparables")
    avg_comparable_price = F.when(
        n_comparables >= min_comparables, F.col("total") / n_comparables
    )
    return properties_df.join(broadcast_if_small(market_stats_df), join_keys).select(
        "id",
        "price",
        n_comparables,
        avg_comparable_price.alias("avg_comparable_price"),
        (F.col("price") / avg_comparable_price).alias("price_ratio"),
    )
