"""Matching jobs that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooftree.matching.arrivals import match_new_listings
from rooftree.matching.fuzzy import find_duplicate_homes
from rooftree.matching.relistings import group_relistings
from rooftree.sources.inputs import read_input, read_listings


def relisted_home_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listing ids into homes by shared address or description.

    Counting ids overstates supply, since homes are relisted and offered by several agents.
    """
    return group_relistings(read_listings(spark, data_dir))


def same_home_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match listings of the same home despite address variants and rewritten descriptions.

    This finds homes that changed agents, which exact matching misses.
    """
    return find_duplicate_homes(read_listings(spark, data_dir))


def later_listing_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each id in `later_listings` to a known home, if any, and return its previous price.

    A new id does not necessarily mean new supply, and a change of agent can hide a price cut.
    """
    later_listings = read_input(spark, data_dir, "later_listings")
    return match_new_listings(read_listings(spark, data_dir), later_listings)
