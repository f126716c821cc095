"""Row-level derived columns for listings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftree.functions.casts import iso_date_sql

# Placeholder used when a listing page has no property type.
UNKNOWN_TYPE = "N/A"

# Rows landing more than this many days after their listing date are too late for weekly aggregates.
LATE_DAYS = 14

# Leases of at least this many years do not reduce the price.
LONG_LEASE_YEARS = 120

# Property types that agents use interchangeably for a flat.
FLAT_TYPES = ("flat", "apartment", "maisonette", "penthouse", "studio")

# Columns derived in staging, defined as SQL so that a catalog view can reuse them.
DERIVED_SQL = {
    "postcode": "concat(outcode, ' ', incode)",
    "date_listed": iso_date_sql("listing_date"),
    "price_per_bedroom": "if(bedrooms > 0, try_cast(round(price / bedrooms) AS bigint), price)",
}


def postcode() -> Column:
    """Join the outcode and incode with a space; null if either is null."""
    return F.expr(DERIVED_SQL["postcode"])


def date_listed() -> Column:
    """Parse the listing date; null unless it is a valid YYYY-MM-DD date."""
    return F.expr(DERIVED_SQL["date_listed"])


def price_per_bedroom() -> Column:
    """Return the price per bedroom in whole pounds, or the full price for studios or null counts."""
    return F.expr(DERIVED_SQL["price_per_bedroom"])


def price_per_sqm() -> Column:
    """Return the price in pounds per square metre; null unless the size is positive."""
    return F.when(F.col("size_sqm") > 0, F.col("price") / F.col("size_sqm"))


def is_leasehold() -> Column:
    """Return whether the tenure is leasehold (case-insensitive); null if the tenure is null."""
    return F.lower("tenure_type") == "leasehold"


def normalize_label(label: Column) -> Column:
    """Lowercase a property type or tenure and replace hyphens and underscores with spaces."""
    return F.translate(F.lower(label), "-_", "  ")


def known_type() -> Column:
    """Return the lowercase property type; null if it is unknown."""
    return _null_if_unknown_type(F.col("property_type"))


def property_category(property_type: Column) -> Column:
    """Normalize a property type like `known_type`, mapping all flat types to one category."""
    normalized = _null_if_unknown_type(property_type)
    return F.when(normalized.isin(*FLAT_TYPES), FLAT_TYPES[0]).otherwise(normalized)


def _null_if_unknown_type(property_type: Column) -> Column:
    return F.nullif(F.lower(property_type), F.lit(UNKNOWN_TYPE.lower()))


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the full text, for use in equality comparisons.

    Descriptions can be tens of thousands of characters long; a digest is only 32 bytes to shuffle.
    """
    return F.unhex(F.sha2(text, 256))


def listed_before(cutoff: date) -> Column:
    """Return whether `date_listed` is before `cutoff`; false, not null, for an undated listing."""
    return (F.col("date_listed") < cutoff).eqNullSafe(True)
