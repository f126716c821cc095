"""Exact matching of homes relisted under a new id with the same address or description."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.listings import text_digest
from rooftree.operators.graph import connected_components, build_star_edges
from rooftree.workspace import materialize

# Shorter descriptions are boilerplate that different homes share.
MIN_DESCRIPTION_LENGTH = 100


def group_relistings(listings: DataFrame) -> DataFrame:
    """Return each `id` with its home's lowest id (`home_id`) and number of ids (`n_ids`).

    Two ids are linked if any of their rows share a postcode and either the same address, bedrooms
    and size, or the same long description. Each connected component of these links is one home.
    """
    description = F.col("description")
    long_description = F.when(
        F.length(description) >= MIN_DESCRIPTION_LENGTH, description
    )
    # Adding zero normalises -0.0 to 0.0, so equal numbers cast to the same string.
    address_key = _fingerprint(
        F.col("address"), F.col("bedrooms") + 0.0, F.col("size_sqm") + 0.0
    )
    fingerprints = F.explode(F.array(address_key, _fingerprint(long_description)))
    match_keys = materialize(listings.select("id", fingerprints.alias("mark")).dropna())

    homes = connected_components(
        build_star_edges(match_keys, "mark", "id")
    ).withColumnRenamed("node", "id")
    return (
        listings.select("id")
        .distinct()
        .join(homes, "id", "left")
        .select(
            "id",
            F.coalesce("component", "id").alias("home_id"),
            F.coalesce("size", F.lit(1)).alias("n_ids"),
        )
    )


def _fingerprint(*values: Column) -> Column:
    """Return a digest of `outcode`, `incode` and `values`, or null if any of them is null."""
    texts = [
        value.cast("string") for value in (F.col("outcode"), F.col("incode"), *values)
    ]
    length_prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return text_digest(F.concat(*length_prefixed))
