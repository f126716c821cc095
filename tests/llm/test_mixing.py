"""Test source mixing: budgets against hand-computed cases, and sampling against a global sort."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rooftree.llm import jobs
from rooftree.llm.mixing import (
    ANY,
    MixConfig,
    allocate_leaf_budgets,
    mix_sources,
    plan_mix,
)
from tests.llm.support import (
    make_df,
    kept_clashes,
    get_physical_plan,
    uses_python_udf,
    get_sample_dir,
    add_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, domain string, lang string, source string, text string"
TOKEN_COUNTS = {
    "a/en/1": 100,
    "a/en/2": 1000,
    "a/de/1": 1000,
    "b/en/3": 5000,
    "b/de/3": 5000,
}


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        (MixConfig(total_tokens=800), [100, 100, 200, 200, 200]),
        (MixConfig(total_tokens=2000), [100, 400, 500, 500, 500]),
        (MixConfig(total_tokens=4100), [100, 950, 1000, 1025, 1025]),
        (MixConfig(total_tokens=8100), [100, 1000, 1000, 3000, 3000]),
        (MixConfig(total_tokens=2000, max_epochs=2), [200, 300, 500, 500, 500]),
        (MixConfig(corpus_share=9, max_epochs=2), [200, 2000, 2000, 10000, 10000]),
        (
            MixConfig({(ANY, "en"): 3, ("b", "en"): 0}, total_tokens=800),
            [100, 200, 100, 0, 400],
        ),
    ],
    ids=["ample", "sibling", "parent", "root", "epochs", "short overall", "weights"],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, recipe, expected):
    rows = [(path.split("/"), tokens) for path, tokens in TOKEN_COUNTS.items()]
    budgets = allocate_leaf_budgets(
        make_df(spark, rows, "path array<string>, tokens long"), recipe, 3
    )
    by_path = {"/".join(row.path): row.budget for row in budgets.collect()}
    assert by_path == dict(zip(TOKEN_COUNTS, expected))


def test_each_leaf_samples_shortest_prefix_that_meets_budget(spark, as_if_large):
    rng = random.Random(1)
    sources = ["hot"] * 600 + ["warm"] * 70 + ["rare"] * 5
    rows = [
        (n, "web", "en", source, "w " * rng.randint(1, 50))
        for n, source in enumerate(sources)
    ]
    docs = make_df(spark, rows, DOCUMENT_SCHEMA)
    config = MixConfig(total_tokens=9000, max_epochs=3, seed=7)
    rare_budget = 3 * sum(len(row[4]) // 2 for row in rows if row[3] == "rare")
    remaining = {
        "rare": rare_budget,
        "hot": (9001 - rare_budget) // 2,
        "warm": (9001 - rare_budget) // 2,
    }

    epochs = docs.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    expected = []
    for row in epochs.orderBy(
        "epoch", F.xxhash64(F.lit(7), "epoch", "doc_id")
    ).collect():
        if remaining[row.source] > 0:
            remaining[row.source] -= len(row.text) // 2
            expected.append((row.doc_id, row.epoch))
    sampled = (
        mix_sources(docs.repartition(5), config).orderBy("epoch", "ticket").collect()
    )
    assert [(row.doc_id, row.epoch) for row in sampled] == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None, "a b"),
        (2, "web", "en", "s", None),
        (3, "web", "en", "s", ""),
    ]
    rows += [
        (4, "web", "en", "s", "word " * 200_000),
        *[(None, "web", None, "s", "c")] * 2,
    ]
    docs = add_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "epoch", "ticket", "path", "cutoff"
    )
    sampled = mix_sources(docs, MixConfig()).drop("text").collect()
    assert Counter((row.doc_id, row.n_tokens, row.epoch) for row in sampled) == Counter(
        [(1, 2, 0), (4, 200_000, 0), (None, 1, 0), (None, 1, 0)]
    )
    assert all(map(kept_clashes, sampled))
    assert mix_sources(make_df(spark, [], DOCUMENT_SCHEMA), MixConfig()).count() == 0


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        MixConfig({("web",): -1})


def test_job_matches_target_domain_weights(spark):
    sampled = jobs.training_mix(spark, get_sample_dir())
    tokens = defaultdict(int)
    assert not uses_python_udf(sampled)
    for row in sampled.collect():
        tokens[row.domain] += row.n_tokens
    shares = {domain: count / sum(tokens.values()) for domain, count in tokens.items()}
    expected = {"web": 0.45, "books": 0.2, "news": 0.15, "science": 0.2}
    assert shares == pytest.approx(expected, abs=0.02)


def test_plan_reports_shortfall_reallocation(spark):
    rows = [("a", "x", 10), ("a", "y", 100), ("b", None, 1000), ("b", "z", None)]
    docs = make_df(spark, rows, "domain string, source string, size long")
    config = MixConfig(total_tokens=400, max_epochs=2)
    plan = plan_mix(docs, config, ["domain", "source"], docs["size"])
    assert "NestedLoop" not in get_physical_plan(
        plan
    ) and "Cartesian" not in get_physical_plan(plan)
    assert plan.orderBy("path").collect() == [
        (["a", "x"], 10, 100, 20, 2.0),
        (["a", "y"], 100, 100, 180, 1.8),
        (["b", None], 1000, 200, 200, 0.2),
        (["b", "z"], 0, 0, 0, 0.0),
    ]
