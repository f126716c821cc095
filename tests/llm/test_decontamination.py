"""Decontamination tests, checked against brute-force n-gram matching in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rooftree.llm import decontamination
from rooftree.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.support import (
    make_df,
    kept_clashes,
    tokenize,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_contamination(text: str | None, items: list[tuple], window: int) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(len(item_words), window)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids)


@pytest.fixture(params=["broadcast", "shuffled", "colliding hashes"])
def way(request, monkeypatch, as_if_large):
    if request.param == "shuffled":
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 0)
    if request.param == "colliding hashes":
        original_xxhash64 = F.xxhash64
        monkeypatch.setattr(
            F, "xxhash64", lambda *columns: original_xxhash64(*columns) % 3
        )


def test_contamination_matches_brute_force(spark, way):
    rng = random.Random(1)

    def generate_noisy_text(max_words: int) -> str:
        parts = ["a ", "A, ", "b-", "é ", "É\n", "😀 ", "7_"]
        return "".join(rng.choices(parts, k=rng.randint(0, max_words)))

    items = [(n % 9, generate_noisy_text(9)) for n in range(12)]
    docs = make_df(spark, [(n, generate_noisy_text(60)) for n in range(200)])
    marked = mark_contamination(docs, make_df(spark, items, BENCHMARK_SCHEMA), window=4)
    assert not uses_python_udf(marked)
    for row in marked.collect():
        assert (row.n_words, row.n_hit, row["items"]) == reference_contamination(
            row.text, items, 4
        )
        assert sum(span.end - span.start for span in row.spans) == row.n_hit


def test_removes_contaminated_spans_and_preserves_other_text(spark):
    items = make_df(
        spark, [(1, "one two three four"), (2, "the end")], BENCHMARK_SCHEMA
    )
    expected_by_text = {
        "  Say: ONE, two; three... four! Then\nstop. The end.": "  Say: Then\nstop. ",
        "one two three": "",
        "One, two, five.": "One, two, five.",
        None: None,
    }
    cleaned = cut_contaminated_spans(
        make_df(spark, enumerate(expected_by_text)), items, window=3
    )
    assert sorted(cleaned.collect()) == list(enumerate(expected_by_text.values()))


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    question = generate_text(rng, 14)
    items = make_df(
        spark,
        [(1, question), (2, None), (3, "?"), (None, "zz zz")] * 2,
        BENCHMARK_SCHEMA,
    )
    nine_words = " ".join(question.split()[:9])
    rows = [
        (1, None),
        (2, ""),
        (3, nine_words),
        (3, question),
        (None, question),
        (None, "zz zz"),
    ]
    rows += [(5, f"{generate_text(rng, 150_000)} {question}"), (3, question)]
    docs = add_conflicting_columns(
        make_df(spark, rows), "n_hit", "spans", "items", "words", "gram"
    )
    marked = mark_contamination(docs, items).drop("text").collect()
    assert Counter((row.doc_id, row.n_hit, *row["items"]) for row in marked) == Counter(
        [
            (1, 0),
            (2, 0),
            (3, 0),
            (3, 14, 1),
            (None, 14, 1),
            (None, 2),
            (5, 14, 1),
            (3, 14, 1),
        ]
    )
    assert all(map(kept_clashes, marked))
    assert sorted(drop_contaminated(docs, items).collect()) == docs.take(3)


def test_handles_empty_tables(spark):
    docs = make_df(spark, [(1, "a b")])
    items = make_df(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    assert mark_contamination(docs, items.limit(0)).first().n_hit == 0
    assert mark_contamination(docs.limit(0), items).count() == 0
