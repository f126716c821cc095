"""Asking price breakdowns by property features and location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.listings import price_per_sqm
from rooftree.operators.joins import broadcast_if_small
from rooftree.operators.ordered import compute_exact_quantiles, compute_mean_ranks
from rooftree.operators.terms import find_contained_terms
from rooftree.plans.staging import get_latest_landed, get_latest_matched
from rooftree.reports.dashboard import mean_prices
from rooftree.workspace import materialize

NUMERIC_FEATURES = (
    "size_sqm",
    "bedrooms",
    "bathrooms",
    "lease_length_years",
    "ground_rent",
    "service_charge",
    "distance_from_nearest_station_miles",
)


def aggregate_by_size_band(features: DataFrame) -> DataFrame:
    """Aggregate prices by borough and floor area band, including the ratio to the borough mean."""
    borough_window = Window.partitionBy("borough")
    borough_mean = F.sum("price_sum").over(borough_window) / F.sum("n_listings").over(
        borough_window
    )
    return (
        features.groupBy("borough", "size_sqm_bands")
        .agg(
            F.count("*").alias("n_listings"),
            *mean_prices(),
            F.sum(F.col("price").cast("double")).alias("price_sum"),
        )
        .withColumn("ratio_to_borough", F.try_divide("avg_price", borough_mean))
        .drop("price_sum")
    )


def aggregate_by_rooms(features: DataFrame) -> DataFrame:
    """Compute mean and exact median prices by tenure, bedroom count and bathroom count."""
    group_cols = ["tenure_type", "bedrooms", "bathrooms"]
    mean_cols = {
        "avg_price": F.col("price"),
        "avg_price_per_bedroom": F.col("price_per_bedroom"),
    }
    return compute_exact_quantiles(
        features, group_cols, F.col("price"), {"median_price": 0.5}, mean_cols
    ).select(
        *group_cols,
        F.col("n_rows").alias("n_listings"),
        "avg_price",
        "median_price",
        "avg_price_per_bedroom",
    )


def aggregate_by_zone(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute exact medians of price and price per square metre by travel zone."""
    measures = [
        F.col("price").cast("double").alias("price"),
        price_per_sqm().alias("per_sqm"),
    ]
    latest = get_latest_matched(listings, lookup, "price", "size_sqm", "travel_zone")
    unpivoted = latest.unpivot("travel_zone", measures, "measure", "value")

    def pivot_stat(measure: str, stat_col: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(stat_col)))

    return (
        compute_exact_quantiles(
            unpivoted, ["travel_zone", "measure"], F.col("value"), {"median": 0.5}
        )
        .groupBy("travel_zone")
        .agg(
            pivot_stat("price", "n_values").alias("n_properties"),
            pivot_stat("per_sqm", "n_values").alias("n_sized"),
            pivot_stat("price", "median").alias("median_price"),
            pivot_stat("per_sqm", "median").alias("median_price_per_sqm"),
        )
    )


def cube(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build a cube of property counts, agent counts and prices by borough, tenure and month.

    `rolled_up` is the grouping ID bitmask (borough = 4, tenure = 2, listing month = 1), which
    distinguishes subtotals from null dimension values. Properties are pre-aggregated by agent, so
    the cube expands aggregated groups rather than individual rows.
    """
    dimensions = ["borough", "tenure_type", "listing_month"]
    metrics = {
        "n_properties": F.sum("n"),
        "n_agents": F.count_distinct("estate_agent"),
        "avg_price": F.sum("total") / F.sum("n"),
        "min_price": F.min("least"),
        "max_price": F.max("most"),
    }
    return (
        get_latest_matched(
            listings, lookup, "price", "tenure_type", "estate_agent", "borough"
        )
        .withColumn("listing_month", F.trunc("date_listed", "month"))
        .groupBy(*dimensions, "estate_agent")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("price").cast("double")).alias("total"),
            F.min("price").alias("least"),
            F.max("price").alias("most"),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("rolled_up", *dimensions, *metrics)
    )


def compute_feature_correlations(listings: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between each numeric feature and log price."""
    latest = get_latest_landed(listings, "price", *NUMERIC_FEATURES).where(
        F.col("price") > 0
    )
    latest = materialize(
        latest.select(F.col("price").cast("double"), *NUMERIC_FEATURES)
    )
    pairs = latest.unpivot(
        "price", list(NUMERIC_FEATURES), "feature", "amount"
    ).dropna()
    unpivoted = pairs.unpivot("feature", ["amount", "price"], "side", "value")
    ranks = broadcast_if_small(
        compute_mean_ranks(unpivoted, ["feature", "side"], "value")
    )

    for col_name in ("amount", "price"):
        col_ranks = ranks.where(F.col("side") == col_name).select(
            "feature",
            F.col("value").alias(col_name),
            F.col("rank").alias(f"{col_name}_rank"),
        )
        pairs = pairs.join(col_ranks, ["feature", col_name])

    correlations = pairs.groupBy("feature").agg(
        F.count("*").alias("n_pairs"),
        _safe_corr(F.col("amount"), F.log("price")).alias("pearson"),
        _safe_corr(F.col("amount_rank"), F.col("price_rank")).alias("spearman"),
    )
    feature_names = latest.sparkSession.tvf.explode(F.lit(list(NUMERIC_FEATURES))).toDF(
        "feature"
    )
    return feature_names.join(correlations, "feature", "left").fillna({"n_pairs": 0})


def _safe_corr(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant (`corr` would raise)."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def extract_search_keywords(search_requests: DataFrame) -> DataFrame:
    """Return the distinct search keywords, trimmed and lowercased, in a `term` column."""
    raw_terms = search_requests.select(
        F.explode(F.split("keywords", ",")).alias("piece")
    )
    return (
        raw_terms.select(F.lower(F.trim("piece")).alias("term"))
        .where("term != ''")
        .distinct()
    )


def compute_keyword_premium(
    search_requests: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compute mean prices of properties with and without each keyword in their description."""
    keywords = materialize(extract_search_keywords(search_requests))
    properties = materialize(
        get_latest_landed(listings, "price", "description").select(
            "id",
            F.col("price").cast("decimal(20,0)"),
            F.lower("description").alias("text"),
        )
    )
    match_totals = (
        find_contained_terms(properties, "id", "text", keywords)
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("price").alias("total"))
    )
    # Derive non-matching totals by subtraction; decimal sums keep the difference exact.
    n_all, total_all = properties.agg(F.count("*"), F.sum("price")).first()
    n_with = F.zeroifnull("n")
    total_with = F.zeroifnull("total")
    total_without = F.lit(total_all) - total_with
    return keywords.join(match_totals, "term", "left").select(
        F.col("term").alias("keyword"),
        n_with.alias("n_with"),
        F.try_divide(total_with.cast("double"), n_with).alias("avg_price_with"),
        F.try_divide(total_without.cast("double"), n_all - n_with).alias(
            "avg_price_without"
        ),
    )
