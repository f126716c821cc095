"""Strict conversion of scraped text to numbers and dates.

Spark's casts are too lenient for schema validation: they parse `2d` as 2.0 and `2024` as a date.
Each parser here validates the format first and returns null for invalid input instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits, allowing a sign and surrounding spaces."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a double, allowing a sign, fraction, exponent and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def iso_date_sql(column: str) -> str:
    """Return a SQL expression that parses a column as a valid date in strict YYYY-MM-DD format."""
    return f"if({column} RLIKE r'{_ISO_DATE}', try_cast({column} AS date), NULL)"


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid date in day/month/year format with a four-digit year."""
    year_first = F.regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1")
    return F.when(text.rlike(_DAY_FIRST_DATE), year_first.try_cast("date"))


def round_half_even(value: Column, scale: int) -> Column:
    """Round a double half to even by its exact binary value: 0.125 is a tie, 2.675 is just below.

    `bround` uses the shortest decimal representation and would treat both as ties.
    """
    return F.replace(F.format_number(value, scale), F.lit(",")).try_cast("double")
