"""Normalize postcodes and addresses so that they match across agents' spelling variations."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common address abbreviations and their expansions.
ABBREVIATIONS = {
    "ave": "avenue",
    "cl": "close",
    "cres": "crescent",
    "ct": "court",
    "dr": "drive",
    "gdns": "gardens",
    "ho": "house",
    "ln": "lane",
    "pl": "place",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "ter": "terrace",
    "twr": "tower",
}

# Designators that precede a unit or door number and are ignored when matching.
UNIT_WORDS = ("apartment", "apt", "flat", "no", "number", "unit")

_TRAILING_POSTCODE = r"\b[a-z]{1,2}[0-9][a-z0-9]?(?: *[0-9][a-z]{2})?\W*\z"
_NUMBERED_UNIT = (
    r"(?U)\b(?:apartment|apt|flat|unit)\b[\s.#-]*(?:(?:no|number)\b[\s.]*)?[^\W\d]?\d"
)


def normalize_postcode(postcode: Column) -> Column:
    """Remove spaces from a postcode and uppercase its ASCII letters."""
    return F.translate(postcode, ascii_lowercase + " ", ascii_uppercase)


def tokenize(text: Column) -> Column:
    """Split text into lowercase word tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\w+"), 0)


def normalize_address(address: Column) -> Column:
    """Lowercase an address and strip apostrophes, unit designators and any trailing postcode."""
    noise_pattern = rf"(?U)['’]|\b(?:{'|'.join(UNIT_WORDS)})\b|{_TRAILING_POSTCODE}"
    return F.regexp_replace(F.lower(address), noise_pattern, "")


def extract_door_numbers(normalized_address: Column) -> Column:
    """Join the tokens of `normalize_address` output that contain a digit; null if none do."""
    numbers = F.regexp_extract_all(
        normalized_address, F.lit(r"(?U)\b[^\W\d]*+\d\w*+"), 0
    )
    return F.nullif(F.array_join(numbers, " "), F.lit(""))


def has_unit_number(address: Column) -> Column:
    """Return whether an address contains a unit number, such as `Flat 3`."""
    return F.regexp_replace(F.lower(address), f"(?U){_TRAILING_POSTCODE}", "").rlike(
        _NUMBERED_UNIT
    )


def extract_street_name(normalized_address: Column) -> Column:
    """Concatenate the tokens without digits, expanding abbreviations and ignoring spacing."""
    mapping = F.create_map(
        *(F.lit(word) for pair in ABBREVIATIONS.items() for word in pair)
    )
    words = F.regexp_extract_all(normalized_address, F.lit(r"(?U)\b[^\W\d]++\b"), 0)
    expanded = F.transform(
        words, lambda word: F.coalesce(F.try_element_at(mapping, word), word)
    )
    return F.array_join(expanded, "")


def deletion_variant_hashes(name: Column) -> Column:
    """Return the hashes of `name` and each of its single-character deletion variants.

    Two names share a hash if they differ by one deletion, insertion, substitution or adjacent
    transposition, so an equi-join on the hashes finds typos without pairwise comparison.
    """

    def hash_variant(pos: Column) -> Column:
        return F.xxhash64(F.concat(F.left(name, pos - 1), F.substr(name, pos + 1)))

    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(name) + 1), hash_variant)
    )
