"""Incremental matching that classifies newly landed listings as new or relisted homes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.matching.fuzzy import postcode_join_key, find_duplicate_homes
from rooftree.operators.joins import (
    broadcast_if_small,
    apply_bloom_filter,
    clear_partitioning,
)
from rooftree.operators.ranking import RowOrdering, deduplicate_by_key
from rooftree.plans.staging import RECENCY_COLUMNS, get_latest_landed
from rooftree.workspace import materialize


def match_new_listings(known: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per incoming id, with its latest `price` and `home_id` (its home's lowest id).

    `known_id` and `known_price` come from the home's most recent listing in `known`, and are null
    for a new home. Matching is equivalent to running `find_duplicate_homes` over both tables, but
    only properties ever observed at an incoming listing's postcode need to be compared.
    """
    candidates = _get_candidate_listings(known, incoming)
    matches = materialize(
        find_duplicate_homes(candidates.unionByName(incoming)).select("id", "home_id")
    )

    def get_latest_with_home_id(listings: DataFrame) -> DataFrame:
        latest = get_latest_landed(listings, "price").join(matches, "id", "left")
        return latest.withColumn("home_id", F.coalesce("home_id", "id"))

    latest_incoming = materialize(get_latest_with_home_id(incoming))
    duplicate_ids = matches.join(latest_incoming, "home_id", "left_semi").select("id")
    history = apply_bloom_filter(
        known, duplicate_ids.union(latest_incoming.select("home_id")), "id"
    )
    latest_known = deduplicate_by_key(
        get_latest_with_home_id(history),
        ["home_id"],
        RowOrdering(RECENCY_COLUMNS, ["id"]),
    ).select(
        "home_id", F.col("id").alias("known_id"), F.col("price").alias("known_price")
    )
    latest_incoming = latest_incoming.join(
        clear_partitioning(latest_known), "home_id", "left"
    )
    return latest_incoming.select("id", "home_id", "price", "known_id", "known_price")


def _get_candidate_listings(known: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return all known rows for the incoming ids and for ids that share a postcode with them.

    The Bloom filter may let false positives through. Those ids were never observed at these
    postcodes, so they do not affect the matches there.
    """
    known_keys, incoming_keys = (
        df.select("id", postcode_join_key().alias("place")) for df in (known, incoming)
    )
    previous_keys = apply_bloom_filter(known_keys, incoming_keys, "id").join(
        incoming_keys, "id", "left_semi"
    )
    postcodes = broadcast_if_small(
        incoming_keys.unionByName(previous_keys).select("place").distinct()
    )
    return apply_bloom_filter(
        known,
        incoming_keys.unionByName(known_keys.join(postcodes, "place", "left_semi")),
        "id",
    )
