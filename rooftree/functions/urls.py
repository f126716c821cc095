"""Build form-encoded URL query strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def form_encode(text: Column) -> Column:
    """Keep ASCII letters, digits and `_.-~`; encode spaces as `+` and other bytes as `%XX`."""
    # Spark's encoder follows an older rule for two characters: it escapes `~` and keeps `*`.
    encoded = F.replace(F.url_encode(text), F.lit("%7E"), F.lit("~"))
    return F.replace(encoded, F.lit("*"), F.lit("%2A"))


def with_query(base_url: str, params: Mapping[str, Column]) -> Column:
    """Build `base_url?name=value&...` in the given order, omitting parameters with null values."""
    pairs = [
        F.concat(F.lit(f"{name}="), form_encode(value.cast("string")))
        for name, value in params.items()
    ]
    return F.concat(F.lit(f"{base_url}?"), F.concat_ws("&", *pairs))
