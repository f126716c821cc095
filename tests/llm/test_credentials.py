"""Secret scanning tests: known patterns are checked against Python regexes, statistics by simulation.

All passwords, keys and tokens in this file are fake test data.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from math import floor, log2
from statistics import mean

import pytest
from pyspark.sql import functions as F

from rooftree.llm import jobs
from rooftree.llm.credentials import RANDOM_KIND, p_value, redact, scan_secrets
from rooftree.llm.randomness import ENCODINGS, run_randomness_tests
from tests.llm.support import (
    make_df,
    kept_clashes,
    generate_text,
    uses_python_udf,
    get_sample_dir,
    read_sample_rows,
    add_conflicting_columns,
)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
CREDENTIAL_PATTERNS = [
    (
        "assign",
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

NON_SECRET_TEXTS = [
    "Donaudampfschifffahrtsgesellschaft",
    "getUserAccountSettingsFromCache",
    "com/questions/12345678/how-to-sort-a-list-in-python",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "Annual_Report_2019_Final_v2",
    "31415926535897932384626433832795",
    "0123456789ABCDEF0123456789ABCDEF",
    "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
    "-" * 60,
]


def reference_credential_spans(text: str | None) -> list[tuple]:
    matches = sorted(
        (match.start(), pattern_index, match.end(), kind)
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            CREDENTIAL_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, end, kind in matches]


def spans(row, *, discovered: bool = False) -> list[tuple]:
    return [
        (s.kind, s.start, s.end)
        for s in row.secrets
        if (s.kind == RANDOM_KIND) == discovered
    ]


def keys(rng: random.Random, length: int, n_per_encoding: int) -> list[str]:
    return [
        "".join(rng.choices(symbols, k=length))
        for _, symbols in ENCODINGS * n_per_encoding
    ]


def test_known_patterns_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "Token",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é\n",
        "AKIA",
        "Q7" * 4,
    ]
    parts += ["password=", "0fa9" * 3, "abc"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)] + [
        "token=token: abcdefgh"
    ]
    scanned = scan_secrets(make_df(spark, enumerate(texts))).collect()
    assert [spans(row) for row in scanned] == [
        reference_credential_spans(text) for text in texts
    ]
    assert {kind for row in scanned for kind, *_ in spans(row)} == {
        "assign",
        "access",
        "hex",
    }


def test_random_token_statistics_have_expected_means(spark):
    tokens = make_df(spark, enumerate(keys(random.Random(2), 200, 150)))
    results = [
        row[0] for row in tokens.select(run_randomness_tests(F.col("text"))).collect()
    ]
    for statistic in ("symbols", "runs", "serial"):
        assert mean(result[statistic] for result in results) == pytest.approx(
            1, abs=0.15
        )
    assert mean(r.classes for r in results if r.encoding == "hex") == pytest.approx(
        1, abs=0.25
    )
    assert {result.encoding for result in results} == {name for name, _ in ENCODINGS}


def test_detects_random_tokens_without_false_positives(spark):
    rng = random.Random(3)
    secrets = keys(rng, 32, 10) + keys(rng, 64, 10)
    words = [generate_text(rng, 8).replace(" ", "") for _ in range(1000)]
    tokens = secrets + NON_SECRET_TEXTS + words
    scanned = scan_secrets(
        make_df(spark, enumerate(f"😀 see {token}." for token in tokens))
    ).collect()
    detected = {
        row.text[start:end]
        for row in scanned
        for _, start, end in spans(row, discovered=True)
    }
    assert detected <= set(secrets)
    assert len(detected) >= 0.85 * len(secrets)
    assert {secret for secret in secrets if len(secret) == 64} <= detected


def test_detections_match_benjamini_hochberg_per_length_band(spark):
    rng = random.Random(4)
    tokens = [key for length in (20, 21, 26, 40) for key in keys(rng, length, 8)]
    tokens += [generate_text(rng, 6).replace(" ", "_") + "_" * 3 for _ in range(400)]
    docs = make_df(spark, enumerate(tokens))
    bands = defaultdict(list)
    for token, result in docs.select(
        "text", run_randomness_tests(F.col("text"))
    ).collect():
        level = max(floor(16 * result.evidence), 0)
        bands[floor(2 * log2(len(token) + 0.5))].append((p_value(level), token))
    expected = set()
    for tests in map(sorted, bands.values()):
        significant_ranks = [
            rank
            for rank, (p, _) in enumerate(tests, 1)
            if p <= 0.05 * rank / len(tests)
        ]
        expected |= {token for _, token in tests[: max(significant_ranks, default=0)]}
    detected = {
        row.text for row in scan_secrets(docs).collect() if spans(row, discovered=True)
    }
    assert detected == expected != set()


def test_scans_and_redacts_edge_case_rows(spark):
    line = f'é token = "{"ab12" * 7}" and '
    rows = [(1, None), (2, ""), (None, line), (4, line * 20_000), (2, "")]
    scanned = scan_secrets(add_conflicting_columns(make_df(spark, rows), "secrets"))
    result = scanned.withColumn(
        "clean", redact(F.col("text"), F.col("secrets"))
    ).collect()
    assert [spans(row) for row in result] == [
        reference_credential_spans(text) for _, text in rows
    ]
    masked = 'é [SECRET]" and '
    assert [row.clean for row in result] == [None, "", masked, masked * 20_000, ""]
    assert all(map(kept_clashes, result))
    assert scan_secrets(make_df(spark, [])).count() == 0


def test_job_hashes_and_counts_known_pattern_spans(spark):
    result = jobs.document_secrets(spark, get_sample_dir())
    assert not uses_python_udf(result)
    rows = {row.doc_id: row for row in result.collect()}
    for doc in read_sample_rows("documents"):
        expected, row = reference_credential_spans(doc["text"]), rows[doc["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(s[0] == kind for s in expected) for kind, *_ in CREDENTIAL_PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert sum(row.n_random for row in rows.values()) > 0
