"""Statistical randomness tests for tokens, implemented as column expressions.

A token's encoding is inferred as the smallest common alphabet that contains all its symbols. If they
were drawn from that alphabet uniformly and independently, each test gives a chi-squared statistic
with a few degrees of freedom, regardless of length. For words, names, paths and numbers, the
statistics instead grow in proportion to the length.

The null hypothesis is that a token is ordinary text, so a secret counts as a discovery and the false
discovery rate can be controlled. As a result, a short token can never give strong evidence.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftree.functions.binding import bind

# Alphabets of common encodings, smallest first.
ENCODINGS = (
    ("hex", digits + "abcdef"),
    ("hex", digits + "ABCDEF"),
    ("base32", ascii_uppercase + "234567"),
    ("base36", digits + ascii_lowercase),
    ("base36", digits + ascii_uppercase),
    ("base62", digits + ascii_uppercase + ascii_lowercase),
    ("base64", ascii_uppercase + ascii_lowercase + digits + "+/"),
    ("base64url", ascii_uppercase + ascii_lowercase + digits + "-_"),
    ("mixed", ascii_uppercase + ascii_lowercase + digits + "+/-_"),
)
SYMBOL = "[A-Za-z0-9+/_-]"

# Character classes: each regex pattern and the characters it matches.
_CLASSES = {
    "[0-9]": digits,
    "[A-Z]": ascii_uppercase,
    "[a-z]": ascii_lowercase,
    "[+/_-]": "+/_-",
}

# Minimum contribution of each symbol of ordinary text to the summed statistics. Lowercase letters
# in any order contribute 0.88 through the class and runs tests alone.
_TEXT_EFFECT = 0.8


@dataclass(frozen=True)
class _TokenSample:
    token: Column
    encoding: Column

    @property
    def n(self) -> Column:
        return F.length(self.token).cast("double")

    @property
    def k(self) -> Column:
        return F.length(self.encoding["alphabet"]).cast("double")


def run_randomness_tests(token: Column) -> Column:
    """Run all randomness tests on a token of two or more `SYMBOL`s.

    Returns a struct with the `encoding`, the statistics `symbols`, `classes`, `runs` and `serial`,
    and `evidence`: how many standard deviations they fall below those of ordinary text. The normal
    tail probability beyond `evidence` is a conservative p-value.
    """

    def compute_statistics(encoding: Column) -> Column:
        sample = _TokenSample(token, encoding)
        statistics = (test(sample).alias(name) for name, test in _TESTS.items())
        return F.struct(encoding["name"].alias("encoding"), *statistics)

    def with_evidence(result: Column) -> Column:
        deviation = F.sqrt(sum(result[name] for name in _TESTS))
        return result.withField(
            "evidence", F.sqrt(_TEXT_EFFECT * F.length(token)) - deviation
        )

    return bind(bind(_detect_encoding(token), compute_statistics), with_evidence)


def _detect_encoding(token: Column) -> Column:
    def build_encoding_struct(name: str, alphabet: str) -> Column:
        class_probs = [
            len(set(alphabet) & set(chars)) / len(alphabet)
            for chars in _CLASSES.values()
        ]
        fields = {"name": name, "alphabet": alphabet, "shares": class_probs}
        return F.struct(*(F.lit(value).alias(field) for field, value in fields.items()))

    return F.coalesce(
        *(
            F.when(
                F.btrim(token, F.lit(alphabet)) == "",
                build_encoding_struct(name, alphabet),
            )
            for name, alphabet in ENCODINGS
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _symbol_uniformity(sample: _TokenSample) -> Column:
    """Compute Pearson's chi-squared over the symbols of the alphabet, standardised and squared."""
    n, k = sample.n, sample.k
    squared_counts = F.transform(
        F.split(sample.encoding["alphabet"], ""),
        lambda symbol: (n - F.octet_length(F.replace(sample.token, symbol))) ** 2,
    )
    chi_squared = k / n * _array_sum(squared_counts) - n
    return (chi_squared - (k - 1)) ** 2 / (2 * (k - 1) * (1 - 1 / n))


def _class_uniformity(sample: _TokenSample) -> Column:
    """Compute Pearson's chi-squared over character classes, which has power even on short tokens."""

    def chi_squared_term(index: int, pattern: str) -> Column:
        expected = sample.n * sample.encoding["shares"][index]
        residual = F.regexp_count(sample.token, F.lit(pattern)) - expected
        return F.when(expected > 0, residual**2 / expected).otherwise(0.0)

    return sum(
        chi_squared_term(index, pattern) for index, pattern in enumerate(_CLASSES)
    )


def _runs(sample: _TokenSample) -> Column:
    """Compute the number of character-class runs, standardised and squared (Mood, 1940)."""
    n = sample.n
    class_probs = sample.encoding["shares"]
    p_same_pair = _array_sum(F.transform(class_probs, lambda p: p**2))
    p_same_triple = _array_sum(F.transform(class_probs, lambda p: p**3))
    runs = F.regexp_count(
        sample.token, F.lit("|".join(f"{pattern}+" for pattern in _CLASSES))
    )
    mean = 1 + (n - 1) * (1 - p_same_pair)
    variance = (n - 1) * p_same_pair * (1 - p_same_pair) + 2 * (n - 2) * (
        p_same_triple - p_same_pair**2
    )
    return (runs - mean) ** 2 / variance


def _serial_correlation(sample: _TokenSample) -> Column:
    """Compute the lag-1 autocorrelation of symbol values, standardised and squared."""
    k = sample.k
    positions = F.transform(
        F.split(sample.token, ""),
        lambda symbol: F.position(symbol, sample.encoding["alphabet"]),
    )

    def multiply_adjacent(centred: Column) -> Column:
        return F.transform(
            centred, lambda value, i: value * F.zeroifnull(F.get(centred, i + 1))
        )

    centred = bind(
        (k + 1) / 2,
        lambda mean: F.transform(positions, lambda position: position - mean),
    )
    return (_array_sum(bind(centred, multiply_adjacent)) / ((k**2 - 1) / 12)) ** 2 / (
        sample.n - 1
    )


_TESTS = {
    "symbols": _symbol_uniformity,
    "classes": _class_uniformity,
    "runs": _runs,
    "serial": _serial_correlation,
}
