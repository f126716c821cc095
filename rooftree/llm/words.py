"""Column expressions for splitting text into words.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased, so
tokens do not depend on the locale or Unicode version.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTERS = r"a-zA-Z0-9\x{80}-\x{10FFFF}"
WORD = f"[{_WORD_CHARACTERS}]+"
SEPARATOR = f"[^{_WORD_CHARACTERS}]*"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def tokenize(text: Column | str) -> Column:
    """Return the ASCII-lowercased words in order, or an empty array for null."""
    return F.regexp_extract_all(ascii_lower(null_to_empty(text)), F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD)).cast("long")
