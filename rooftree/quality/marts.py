"""Features mart quality checks: rows dropped by its filters and rows skipped by appends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.listings import postcode
from rooftree.operators.joins import clear_partitioning
from rooftree.operators.ranking import RowOrdering
from rooftree.plans.features import (
    MART_KEY,
    has_single_home_bedrooms,
    has_single_home_type,
)


def compute_row_funnel(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count rows by first failed rule, rows kept and resulting mart rows per ingest date."""
    rules = {
        "n_no_postcode": F.col("postcode").isNotNull(),
        "n_unmatched": F.col("n_matches").isNotNull(),
        "n_bad_bedrooms": has_single_home_bedrooms(),
        "n_bad_type": has_single_home_type(),
    }
    drop_reasons = [
        F.when(~is_valid.eqNullSafe(True), name) for name, is_valid in rules.items()
    ]
    status = F.col("fate")
    match_counts = lookup.groupBy("postcode").agg(F.count("*").alias("n_matches"))
    return (
        listings.withColumn("postcode", postcode())
        .join(clear_partitioning(match_counts), "postcode", "left")
        .withColumn("fate", F.coalesce(*drop_reasons, F.lit("n_kept")))
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(status == name).alias(name) for name in (*rules, "n_kept")),
            F.sum(F.when(status == "n_kept", F.col("n_matches")).otherwise(0)).alias(
                "n_mart_rows"
            ),
        )
    )


def find_missed_corrections(features: DataFrame) -> DataFrame:
    """Find mart keys whose price was corrected by a later file, which daily appends ignore.

    Compares each key's lowest price on its earliest and latest ingest dates.
    """
    earliest = RowOrdering(least=["ingest_date", "price"]).best()
    latest = RowOrdering(latest=["ingest_date"], least=["price"]).best("ingest_date")
    return (
        features.groupBy(*MART_KEY)
        .agg(earliest.alias("stored"), latest.alias("corrected"))
        .where("stored.price != corrected.price")
        .select(
            *MART_KEY,
            F.col("stored.ingest_date").alias("stored_on"),
            F.col("stored.price").alias("stored_price"),
            F.col("corrected.ingest_date").alias("corrected_on"),
            F.col("corrected.price").alias("corrected_price"),
        )
    )


def audit_append_rules(features: DataFrame, stored_through: date) -> DataFrame:
    """Count the feature rows that the strict and safe append rules would add to three targets.

    Target `all` holds the rows ingested through `stored_through`, `dated` holds the subset with a
    listing date, and `empty` holds none. Under the strict rule, a single null date in the target
    blocks all further appends; see `filter_new_rows`.
    Aggregating by key computes all six counts with one shuffle instead of six joins.
    """
    has_date = F.col("date_listed").isNotNull()
    n_stored = F.col("n_stored")
    targets = {
        "all": n_stored,
        "dated": F.when(has_date, n_stored).otherwise(0),
        "empty": F.lit(0),
    }

    def audit_target(name: str, n_existing: Column) -> Column:
        def count_source_rows(condition: Column) -> Column:
            return F.zeroifnull(F.sum(F.when(condition, F.col("n_offered"))))

        n_target = F.zeroifnull(F.sum(n_existing))
        n_safe = count_source_rows(n_existing == 0)
        is_blocked = F.count_if((n_existing > 0) & ~has_date) > 0
        n_strict = (
            F.when(n_target == 0, n_safe)
            .when(is_blocked, 0)
            .otherwise(count_source_rows((n_existing == 0) & has_date))
        )
        return F.struct(
            F.lit(name).alias("target"),
            n_target.alias("n_target"),
            n_strict.alias("n_strict"),
            n_safe.alias("n_safe"),
            is_blocked.alias("is_frozen"),
        )

    return (
        features.groupBy(*MART_KEY)
        .agg(
            F.count("*").alias("n_offered"),
            F.count_if(F.col("ingest_date") <= stored_through).alias("n_stored"),
        )
        .agg(
            F.array(
                *(
                    audit_target(name, n_existing)
                    for name, n_existing in targets.items()
                )
            ).alias("audits")
        )
        .select(F.inline("audits"))
    )
