"""Detect license notices in text using prioritized signature rules.

Text is tokenized into lowercase words so that line breaks, comment markers and punctuation never
prevent a match. A single keyword pass prefilters the rules: a rule's regex runs only if all its
keywords are present. Overlaps are resolved by suppressing detections contained in another, then
preferring the earlier rule among the rest.

Everything uses built-in row-level expressions, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.binding import bind
from rooftree.llm.columns import with_fields
from rooftree.llm.words import tokenize

_RULES_TYPE = (
    "array<struct<rule: int, label: string, keywords: array<string>, pattern: string,"
    " confidence: double, pinned: boolean>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for the license `label`.

    `pattern` is a regex over whole lowercase words separated by single spaces, where `_` matches
    any word. It must match a bounded number of words, and every match must contain all `keywords`.
    Detections from a `pinned` rule are kept even when others overlap them.
    """

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    pinned: bool = False


def pinned_phrase(label: str, phrase: str, confidence: float = 0.8) -> Rule:
    """Build a pinned rule that reports every occurrence of `phrase`."""
    return Rule(label, tuple(phrase.split()), phrase, confidence, pinned=True)


def parse_rules(rules_text: str) -> list[Rule]:
    """Parse text in the `license_rules.txt` format into rules in priority order."""
    rules, confidence = [], 1.0
    for line in map(str.strip, rules_text.splitlines()):
        if line.startswith("confidence "):
            confidence = float(line.split()[1])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            rules.append(Rule(label, tuple(keywords.split(",")), pattern, confidence))
    return rules


def standard_rules() -> list[Rule]:
    """Load the bundled rules for common software, content, data and model licenses."""
    return parse_rules(
        (resources.files(__package__) / "license_rules.txt").read_text("utf-8")
    )


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] | None = None, text: str = "text"
) -> DataFrame:
    """Scan the full text of each row in `docs` with `rules`, given in priority order.

    Adds or replaces these columns:

    - `n_words`
    - `detections`: all matches sorted by start, with `start` and `end` (0-based word offsets, end
      exclusive), `rule` (index into `rules`), `label`, `confidence`, `pinned` and `kept`
    - `licenses`: the distinct labels of the kept detections, sorted
    - `score`: the highest confidence among the kept detections, or 0

    A null or empty text has no words and no detections. Rows are processed independently, so
    duplicates are preserved and empty input gives empty output. For identical spans, the earlier
    rule is kept.
    """
    rules = standard_rules() if rules is None else rules

    def scan_tokens(tokens: Column) -> Column:
        resolved = bind(_detect_licenses(tokens, rules), _resolve_overlaps)
        return bind(
            resolved, lambda detections: _summarize_detections(tokens, detections)
        )

    return with_fields(docs, bind(tokenize(text), scan_tokens))


def _detect_licenses(tokens: Column, rules: Sequence[Rule]) -> Column:
    keywords = " ".join(sorted({word for rule in rules for word in rule.keywords}))
    matched_keywords = F.array_intersect(tokens, F.split(F.lit(keywords), " "))
    candidate_rules = bind(
        matched_keywords,
        lambda matched: F.filter(
            _rule_table(rules),
            lambda rule: F.forall(
                rule["keywords"], lambda word: F.array_contains(matched, word)
            ),
        ),
    )

    def apply_rules(candidates: Column) -> Column:
        # Prefix each word with its index, as in `#0 under#1 the#`, so a match includes its offset.
        indexed_tokens = F.transform(
            tokens, lambda word, index: F.concat(F.lit("#"), index, F.lit(" "), word)
        )
        return bind(
            F.when(
                F.size(candidates) > 0,
                F.concat(F.array_join(indexed_tokens, ""), F.lit("#")),
            ),
            lambda indexed_text: F.flatten(
                F.transform(candidates, lambda rule: _match_rule(indexed_text, rule))
            ),
        )

    return F.sort_array(bind(candidate_rules, apply_rules))


def _rule_table(rules: Sequence[Rule]) -> Column:
    def to_indexed_pattern(pattern: str) -> str:
        return f" (?:{pattern})(?=#)".replace(" ", r"(?:#\d+\x20)").replace(
            "_", r"[^#\x20]+"
        )

    records = [
        {**vars(rule), "rule": index, "pattern": to_indexed_pattern(rule.pattern)}
        for index, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(records)), _RULES_TYPE)


def _match_rule(indexed_text: Column, rule: Column) -> Column:
    def to_detection(match: Column) -> Column:
        start = F.regexp_substr(match, F.lit(r"\d+")).cast("long")
        return F.struct(
            start.alias("start"),
            (start + F.regexp_count(match, F.lit("#"))).alias("end"),
            *(
                rule[field].alias(field)
                for field in ("rule", "label", "confidence", "pinned")
            ),
            F.lit(True).alias("kept"),
        )

    return F.transform(
        F.regexp_extract_all(indexed_text, rule["pattern"], 0), to_detection
    )


def _resolve_overlaps(detections: Column) -> Column:
    def contains(outer: Column, inner: Column) -> Column:
        return (outer["start"] <= inner["start"]) & (inner["end"] <= outer["end"])

    def encloses(other: Column, current: Column) -> Column:
        return contains(other, current) & (
            ~contains(current, other) | (other["rule"] < current["rule"])
        )

    def takes_priority(other: Column, current: Column) -> Column:
        overlaps = (other["start"] < current["end"]) & (current["start"] < other["end"])
        return other["kept"] & overlaps & (other["rule"] < current["rule"])

    return bind(
        _suppress(detections, encloses),
        lambda outermost: _suppress(outermost, takes_priority),
    )


def _suppress(
    detections: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Clear `kept` on each detection where `suppresses(other, current)` for an overlapping one.

    Each rule starts at most one match per word, so in the sorted array overlapping detections are
    at most `rules x longest match` positions apart. Checking only that window keeps the runtime
    linear, even for a text full of notices.
    """
    max_length = F.array_max(
        F.transform(detections, lambda detection: detection["end"] - detection["start"])
    )

    def update_kept(current: Column, index: Column, radius: Column) -> Column:
        neighbors = F.slice(
            detections, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
        )
        is_suppressed = F.exists(neighbors, lambda other: suppresses(other, current))
        return current.withField("kept", current["kept"] & ~is_suppressed)

    return bind(
        (F.size(F.array_distinct(detections["rule"])) * max_length).cast("int"),
        lambda radius: F.transform(
            detections, lambda current, index: update_kept(current, index, radius)
        ),
    )


def _summarize_detections(tokens: Column, resolved: Column) -> Column:
    detections = F.transform(
        resolved,
        lambda detection: detection.withField(
            "kept", detection["kept"] | detection["pinned"]
        ),
    )
    kept_detections = F.filter(detections, lambda detection: detection["kept"])
    return F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        detections.alias("detections"),
        F.sort_array(F.array_distinct(kept_detections["label"])).alias("licenses"),
        F.coalesce(F.array_max(kept_detections["confidence"]), F.lit(0.0)).alias(
            "score"
        ),
    )
