"""Quality checks on the postcode lookup: unmatched postcodes and the impact of a new release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.addresses import normalize_postcode
from rooftree.functions.listings import postcode
from rooftree.operators.joins import clear_partitioning


def find_problem_postcodes(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the postcodes whose listings are dropped or duplicated in staging, with the reason.

    `problem` is `missing` for a null postcode, `repeated` if it is duplicated in the lookup,
    `misspelt` if it matches only after normalizing spacing and case, and otherwise `unknown`.
    """
    normalized_postcode = normalize_postcode(F.col("postcode")).alias("squeezed")
    listing_counts = listings.groupBy(postcode().alias("postcode")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids")
    )
    lookup_counts = lookup.groupBy("postcode").agg(F.count("*").alias("n_lookup_rows"))
    normalized_lookup = lookup.select(
        normalized_postcode, F.lit(True).alias("has_similar")
    ).distinct()
    problem = (
        F.when(F.col("postcode").isNull(), "missing")
        .when(F.col("n_lookup_rows") > 1, "repeated")
        .when(F.col("has_similar"), "misspelt")
        .otherwise("unknown")
    )
    return (
        listing_counts.join(lookup_counts, "postcode", "left")
        .fillna({"n_lookup_rows": 0})
        .where(F.col("n_lookup_rows") != 1)
        .select("*", normalized_postcode)
        .join(normalized_lookup, "squeezed", "left")
        .select(
            "postcode", problem.alias("problem"), "n_lookup_rows", "n_rows", "n_ids"
        )
    )


def infer_boroughs(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Infer a borough from the lookup for each unmatched outcode and incode, where possible.

    `basis` is `respelt` if the postcode matches after normalizing spacing and case, and otherwise
    `outcode`. Returns the most common borough in the matching lookup rows and its `share` of them.
    """

    def get_most_common_borough(key: str, basis: str) -> DataFrame:
        sort_key = F.struct((-F.col("count")).alias("rarity"), "borough")
        top_borough = F.struct(
            F.lit(basis).alias("basis"),
            F.min(sort_key)["borough"].alias("borough"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
        counts = (
            lookup.dropna(subset="borough")
            .groupBy(normalize_key(key), "borough")
            .count()
        )
        return clear_partitioning(
            counts.groupBy(f"squeezed_{key}").agg(top_borough.alias(f"by_{key}"))
        )

    def normalize_key(key: str) -> Column:
        return normalize_postcode(F.col(key)).alias(f"squeezed_{key}")

    return (
        listings.groupBy("outcode", "incode")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("postcode", postcode())
        .join(lookup.select("postcode").distinct(), "postcode", "left_anti")
        .select("*", normalize_key("postcode"), normalize_key("outcode"))
        .join(
            get_most_common_borough("postcode", "respelt"), "squeezed_postcode", "left"
        )
        .join(get_most_common_borough("outcode", "outcode"), "squeezed_outcode", "left")
        .withColumn("guess", F.coalesce("by_postcode", "by_outcode"))
        .dropna(subset="guess")
        .select("outcode", "incode", "n_rows", "guess.*")
    )


def compute_release_impact(
    release: DataFrame, lookup: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the postcodes that `release` adds, removes or reassigns, with their raw row counts."""

    def collect_boroughs(df: DataFrame, alias: str) -> DataFrame:
        boroughs = F.array_join(F.sort_array(F.collect_set("borough")), "|")
        return (
            df.where(F.col("postcode").isNotNull())
            .groupBy("postcode")
            .agg(boroughs.alias(alias))
        )

    old = F.col("old_boroughs")
    new = F.col("new_boroughs")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("moved")
    )
    listing_counts = listings.groupBy(postcode().alias("postcode")).count()
    return (
        collect_boroughs(lookup, "old_boroughs")
        .join(collect_boroughs(release, "new_boroughs"), "postcode", "full")
        .where(~old.eqNullSafe(new))
        .join(listing_counts, "postcode", "left")
        .select(
            "postcode",
            change_type.alias("change_type"),
            old,
            new,
            F.zeroifnull("count").alias("n_rows"),
        )
    )
