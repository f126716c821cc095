"""Secret scanning: detect known credential patterns and other statistically random tokens.

Every long run of encoding characters is scored by the tests in `randomness`. A corpus contains
millions of such tokens, so a fixed threshold would produce too many false positives. Instead, the
Benjamini-Hochberg procedure is applied to the whole corpus, with one cutoff per token length band
so that the many long words do not raise the threshold for the few long keys.

This takes two passes and uses only built-in expressions. The first pass collects a small
histogram, and the second needs no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.arrays import prefix_scan
from rooftree.functions.binding import bind
from rooftree.llm.randomness import SYMBOL, run_randomness_tests
from rooftree.llm.words import null_to_empty


@dataclass(frozen=True)
class SecretPattern:
    """Regex for one `kind` of secret. Capture `group` must be at least `min_length` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"

_CANDIDATE_PATTERN = SYMBOL + "{20,}"

# Evidence is floored to discrete levels, which can only increase p-values. This caps the histogram
# at 161 levels in each of 62 bands for any corpus size. The top level corresponds to p < 1e-23.
_LEVELS_PER_DEVIATION = 16
_TOP_LEVEL = 160


def scan_secrets(
    docs: DataFrame,
    cutoffs: Mapping[int, int] | None = None,
    rules: Sequence[SecretPattern] = KNOWN_SECRET_PATTERNS,
    text: str = "text",
) -> DataFrame:
    """Add a `secrets` column to `docs`, replacing any existing column of that name.

    Each secret has a `kind`, and a `start` and exclusive `end` in code points. Secrets are sorted
    by start, then in the order of `rules` with `RANDOM_KIND` last; different kinds may overlap.
    `cutoffs` defaults to the result of `compute_fdr_cutoffs` on `docs`.

    Null or empty text has no secrets. Duplicate rows are kept, and empty input gives empty output.
    """
    cutoffs = compute_fdr_cutoffs(docs, text=text) if cutoffs is None else cutoffs
    text_col = null_to_empty(text)
    spans = {rule.kind: _find_pattern_secrets(text_col, rule) for rule in rules}
    if cutoffs:
        spans[RANDOM_KIND] = _find_random_tokens(text_col, cutoffs)

    def label_spans(priority: int, kind: str) -> Column:
        return F.transform(
            spans[kind],
            lambda span: F.struct(
                span["start"].alias("start"),
                F.lit(priority).alias("place"),
                span["end"].alias("end"),
                F.lit(kind).alias("kind"),
            ),
        )

    empty = F.array().cast(
        "array<struct<start: int, place: int, end: int, kind: string>>"
    )
    ordered = F.sort_array(
        F.concat(empty, *(label_spans(*entry) for entry in enumerate(spans)))
    )
    return docs.withColumn(
        "secrets", F.transform(ordered, lambda span: span.dropFields("place"))
    )


def compute_fdr_cutoffs(
    docs: DataFrame, false_discovery_rate: float = 0.05, text: str = "text"
) -> dict[int, int]:
    """Return the minimum significant evidence level for each token length band.

    Bands with no discoveries are omitted. Every token occurrence in `docs` counts as one test.
    """
    tokens = docs.select(
        F.explode(F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)).alias(
            "token"
        )
    )
    token = F.col("token")
    histogram = tokens.select(
        _length_band(token).alias("band"), _evidence_level(token).alias("level")
    )
    bands = defaultdict(dict)
    for band, level, count in histogram.groupBy("band", "level").count().collect():
        bands[band][level] = count
    cutoffs = {
        band: _step_up_cutoff(counts, false_discovery_rate)
        for band, counts in bands.items()
    }
    return {band: level for band, level in cutoffs.items() if level is not None}


def p_value(level: int) -> float:
    """Return an upper bound on the probability that ordinary text reaches this evidence level."""
    return math.erfc(level / _LEVELS_PER_DEVIATION / math.sqrt(2)) / 2 if level else 1.0


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each group of overlapping `secrets` with one `mask`. Null text stays null."""

    def apply_masks(characters: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def mask_segment(secret: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, index - 1))
            masked = F.concat(substring(prev_end, secret["start"]), F.lit(mask))
            return F.when(secret["start"] >= prev_end, masked)

        suffix = substring(F.array_max(max_ends), F.size(characters))
        return F.concat(F.array_join(F.transform(secrets, mask_segment), ""), suffix)

    max_ends = prefix_scan(secrets["end"], F.greatest)
    redacted = bind(
        F.split(text, ""),
        lambda chars: bind(max_ends, lambda ends: apply_masks(chars, ends)),
    )
    return F.when(F.size(secrets) > 0, redacted).otherwise(text)


def _step_up_cutoff(counts: Mapping[int, int], fdr: float) -> int | None:
    n_tests = sum(counts.values())
    rank = 0
    cutoff = None
    for level in sorted(counts, reverse=True):
        rank += counts[level]
        if p_value(level) <= fdr * rank / n_tests:
            cutoff = level
    return cutoff


def _length_band(token: Column) -> Column:
    return F.floor(2 * F.log2(F.length(token) + 0.5)).cast("int")


def _evidence_level(token: Column) -> Column:
    level = F.floor(run_randomness_tests(token)["evidence"] * _LEVELS_PER_DEVIATION)
    return F.least(F.greatest(level, F.lit(0)), F.lit(_TOP_LEVEL)).cast("int")


def _find_random_tokens(text: Column, cutoffs: Mapping[int, int]) -> Column:
    cutoff_map = F.map_from_arrays(F.lit(list(cutoffs)), F.lit(list(cutoffs.values())))
    return F.filter(
        _find_match_spans(text, _CANDIDATE_PATTERN),
        lambda span: F.try_element_at(cutoff_map, _length_band(span["match"]))
        <= _evidence_level(span["match"]),
    )


def _find_pattern_secrets(text: Column, rule: SecretPattern) -> Column:
    def meets_min_length(span: Column) -> Column:
        value = F.regexp_extract(span["match"], rule.pattern, rule.group)
        return F.length(value) >= rule.min_length

    return F.filter(_find_match_spans(text, rule.pattern), meets_min_length)


def _find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, with offsets from match and gap lengths."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.when(F.size(matches) > 0, prefix_scan(strides, add)).otherwise(
            F.array()
        )
        return F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            ),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)
