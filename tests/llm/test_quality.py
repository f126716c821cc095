"""Test the quality classifier's parameter recovery and accuracy on held-out texts."""

from __future__ import annotations

import random
from statistics import mean

import numpy as np
import pytest

from rooftree.llm import jobs
from rooftree.llm.ordinal import SparseRows, fit_cumulative_link
from rooftree.llm.quality import filter_by_quality, score_quality, train_quality_model
from tests.llm.support import (
    make_df,
    kept_clashes,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    add_conflicting_columns,
)

GRADED_SCHEMA = "doc_id long, text string, grade int"


def generate_graded_text(rng: random.Random, grade: int) -> str:
    """Generate synthetic text for a grade: 1 is junk, 3 has a few toxic words, and 5 is clean."""
    words = generate_text(rng, rng.randint(40, 200), "abcde").split()
    if grade == 1:
        return rng.choice(
            [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 80]
        )
    for _ in range(4 if grade == 3 else 0):
        words.insert(
            rng.randrange(len(words)), rng.choice(["zonk", "grr", "pfui", "yuck"])
        )
    return " ".join(words)


def make_graded_df(spark, seed: int, n_rows: int):
    rng = random.Random(seed)
    grades = rng.choices([1, 3, 5], [1, 1, 4], k=n_rows)
    return make_df(
        spark,
        [
            (n, generate_graded_text(rng, grade), grade)
            for n, grade in enumerate(grades)
        ],
        GRADED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = make_df(
        spark,
        [(900, None, 5), (901, "abc", None), (None, "abc", 1), (902, "", 1)],
        GRADED_SCHEMA,
    )
    docs = add_conflicting_columns(
        make_graded_df(spark, 1, 600).union(edge_cases).union(edge_cases), "label"
    )
    return train_quality_model(docs, docs, max_training_docs=400)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-2, -0.5, 1.5]
    ranks = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = SparseRows(*np.nonzero(matrix), matrix.ravel(), matrix.shape)
    fitted = fit_cumulative_link(features, ranks, np.ones(len(ranks)), 0.01, 100)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.07)


def test_predicts_grades_for_held_out_texts(spark, model):
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )
    held_out = make_graded_df(spark, 2, 400)
    scored = score_quality(held_out, model, min_grade=5).collect()
    assert mean(abs(row.expected_grade - row.grade) < 1 for row in scored) > 0.97
    assert mean((row.probability >= 0.5) == (row.grade == 5) for row in scored) > 0.98
    assert {
        row.grade for row in filter_by_quality(held_out, model, min_grade=2).collect()
    } == {3, 5}


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    clean_text = " ".join(generate_graded_text(rng, 5) for _ in range(2000))
    texts = [
        None,
        "",
        " \n",
        clean_text[:2000] + " | x" * 300_000,
        clean_text,
        clean_text,
    ]
    docs = add_conflicting_columns(
        make_df(spark, [(None, text) for text in texts]), "probability"
    )
    rows = score_quality(docs, model, min_grade=5).drop("text").collect()
    assert [row.expected_grade for row in rows[:3]] == [1, 1, 1]
    assert [row.probability > 0.5 for row in rows] == [False] * 4 + [True] * 2
    assert all(map(kept_clashes, rows))
    assert filter_by_quality(make_df(spark, []), model, 5).count() == 0


@pytest.mark.parametrize(
    ("lessons", "expected"), [([], (None, 1)), ([(1, "abc", 5)], (5, 1))]
)
def test_model_with_fewer_than_two_grades_accepts_all_rows(spark, lessons, expected):
    train_df = make_df(spark, lessons, GRADED_SCHEMA)
    scored = score_quality(
        make_df(spark, [(1, "abc")]), train_quality_model(train_df, train_df), 5
    )
    assert scored.first()[2:] == expected


def test_job_keeps_clean_documents_and_rejects_others(spark):
    kept_by_id = {
        row.doc_id: row.kept
        for row in jobs.document_quality(spark, get_sample_dir()).collect()
    }
    assert len(kept_by_id) == len(read_sample_rows("documents"))
    labels = read_sample_rows("labels")
    assert (
        mean(kept_by_id[x["doc_id"]] == (x["quality"] > x["toxic"]) for x in labels)
        > 0.97
    )
