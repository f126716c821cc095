"""Test license detection against known notices and a brute-force reference implementation."""

from __future__ import annotations

import random
import re
from re import _parser as syntax

import pytest

from rooftree.llm import jobs, policy
from rooftree.llm.licenses import Rule, pinned_phrase, scan_licenses, standard_rules
from tests.llm.support import (
    make_df,
    kept_clashes,
    tokenize,
    get_physical_plan,
    uses_python_udf,
    get_sample_dir,
    read_sample_rows,
    add_conflicting_columns,
)

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    "Released under the\n * MIT   License.": ["mit"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Apache License, Version 2.0, or the MIT license at your option": [
        "apache-2",
        "mit",
    ],
    "© 2020. TOUS DROITS RÉSERVÉS.": ["all-rights-reserved"],
    "Er kam mit dem Zug. She has a driving license and a general public to please.": [],
    "submit licenses to the apache helicopter board": [],
}


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate random text that matches a rule's pattern."""

    def render_nodes(nodes) -> str:
        return "".join(render_node(str(opcode), value) for opcode, value in nodes)

    def render_node(opcode: str, value) -> str:
        if opcode == "LITERAL":
            return chr(value)
        if opcode == "RANGE":
            return chr(rng.randint(*value))
        if opcode == "IN":
            return render_nodes([rng.choice(value)])
        if opcode == "MAX_REPEAT":
            return "".join(
                render_nodes(value[2]) for _ in range(rng.randint(value[0], value[1]))
            )
        return render_nodes(rng.choice(value[1]) if opcode == "BRANCH" else value[3])

    return render_nodes(syntax.parse(pattern)).replace("_", "word")


def reference_license_matches(text: str | None, rules: list[Rule]) -> list[tuple]:
    """Apply every rule without the keyword prefilter, then resolve overlaps pairwise."""
    normalized = "".join(f" {word}" for word in tokenize(text)) + " "
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f" (?:{rule.pattern.replace('_', '[^ ]+')})(?= )", normalized
        )
    )
    outermost = [
        (start, end, rule_index)
        for start, end, rule_index in matches
        if all(
            (s - e, i) >= (start - end, rule_index)
            for s, e, i in matches
            if s <= start and end <= e
        )
    ]
    selected = [
        (start, end, rule_index)
        for start, end, rule_index in outermost
        if not any(s < end and start < e and i < rule_index for s, e, i in outermost)
    ]
    return [(*match, match in selected or rules[match[2]].pinned) for match in matches]


def detections(row) -> list[tuple]:
    return [
        (match.start, match.end, match.rule, match.kept) for match in row.detections
    ]


def test_detects_most_specific_license(spark):
    scanned = scan_licenses(make_df(spark, enumerate(NOTICES))).collect()
    assert {row.text: row.licenses for row in scanned} == NOTICES
    assert all(
        (row.score > 0) == bool(row.licenses) and row.score <= 1 for row in scanned
    )


def test_keyword_prefilter_has_no_false_negatives():
    rng, rules = random.Random(1), standard_rules()
    assert len(rules) > 300
    for rule in rules:
        for _ in range(40):
            assert set(rule.keywords) <= set(
                generate_matching_text(rule.pattern, rng).split()
            ), rule


def test_overlapping_detections_match_brute_force(spark):
    rng = random.Random(2)
    rules = [*policy.BASE_LICENSE_PHRASES, *standard_rules()]
    texts = [
        ", ".join(
            generate_matching_text(rule.pattern, rng)
            for rule in (target_rule, *rng.choices(rules, k=3))
        )
        for target_rule in rules
    ]
    for row in scan_licenses(make_df(spark, enumerate(texts)), rules).collect():
        assert detections(row) == reference_license_matches(row.text, rules)
        assert row.doc_id in {match.rule for match in row.detections}


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("a b c", ["first"]),
        ("b c", ["second"]),
        ("x a b y", ["pin", "wide"]),
        ("a b", ["first"]),
    ],
)
def test_enclosing_match_overrides_rule_priority(spark, text, licenses):
    patterns = {"first": "a b", "second": "b c", "twin": "a _", "wide": "x a b y"}
    rules = [Rule(label, ("b",), pattern, 0.5) for label, pattern in patterns.items()]
    scanned = scan_licenses(
        make_df(spark, [(1, text)]), [*rules, pinned_phrase("pin", "y")]
    )
    assert scanned.first().licenses == licenses


def test_handles_edge_case_rows(spark):
    long_text = "😀 under the MIT license; " * 20_000
    rows = [(1, None), (2, ""), (None, "CC BY-NC 4.0"), (4, long_text), (2, "")]
    scanned = scan_licenses(
        add_conflicting_columns(make_df(spark, rows), "score", "N_WORDS")
    ).collect()
    assert [(row.n_words, row.licenses, row.score) for row in scanned] == [
        (0, [], 0),
        (0, [], 0),
        (5, ["cc-by-nc"], 0.6),
        (100_000, ["mit"], 0.75),
        (0, [], 0),
    ]
    assert len(scanned[3].detections) == 20_000
    assert all(map(kept_clashes, scanned))
    assert scan_licenses(make_df(spark, [])).count() == 0
    assert (
        scan_licenses(make_df(spark, [(1, "MIT license")]), []).first().licenses == []
    )


def test_job_reports_base_phrase_positions(spark):
    result = jobs.document_licenses(spark, get_sample_dir())
    assert not uses_python_udf(result) and "hashpartitioning" not in get_physical_plan(
        result
    )
    rows = {row.doc_id: row for row in result.collect()}
    for doc in read_sample_rows("documents"):
        words, row = tokenize(doc["text"]), rows[doc["doc_id"]]
        matches = {
            start: rule.label
            for rule in policy.BASE_LICENSE_PHRASES
            for start in range(len(words))
            if tuple(words[start : start + len(rule.keywords)]) == rule.keywords
        }
        offset_range = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *offset_range,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(","))
    assert any("gpl-3" in row.labels for row in rows.values())
