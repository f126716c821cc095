"""Test each pipeline stage on a synthetic corpus with junk, duplicates and benchmark leakage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    apply_random_edits,
    make_df,
    kept_clashes,
    generate_text,
    add_conflicting_columns,
)
from tests.support.mishaps import losing_workers

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"

CLEAN = range(200)
JUNK = range(200, 260)
RUDE = range(260, 320)
COPIES = range(320, 420)
NEAR_COPIES = range(420, 430)
LEAKS = range(430, 440)
BLANK = (440, 441)


def write_corpus(spark, output_dir, documents=(), labels=(), benchmark=()) -> str:
    docs = add_conflicting_columns(
        make_df(spark, documents, DOCUMENT_SCHEMA),
        "domain",
        "epoch",
        "document",
        "kept",
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, labels, LABEL_SCHEMA).write.parquet(f"{output_dir}/labels.parquet")
    make_df(spark, benchmark, BENCHMARK_SCHEMA).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    question = generate_text(rng, 20, "abcde")
    texts = {
        n: generate_text(rng, 200, "abcde") for n in (*CLEAN, *JUNK, *RUDE, *LEAKS)
    }
    texts |= {n: texts[n].replace(" ", "### ") for n in JUNK}
    texts |= {n: f"zonk {texts[n]} yuck zonk" for n in RUDE}
    texts |= {n: texts[0] for n in COPIES}
    texts |= {n: apply_random_edits(rng, texts[n - 400], 1) for n in NEAR_COPIES}
    texts |= {n: f"{texts[n]} {question}" for n in LEAKS}
    texts |= dict(zip(BLANK, (None, "")))
    rows = [
        (n, text, rng.choice(["en", None]), rng.choice(["src0", "src8", None]), None)
        for n, text in texts.items()
    ]
    labels = [(n, int(n not in JUNK), int(n in RUDE)) for n in range(0, 320, 2)]
    edge_case_labels = [(1, None, None), (3, 1, None), (9999, 0, 0)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        spark, corpus_dir, rows + rows[:3], labels + edge_case_labels, [(1, question)]
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus, tmp_path_factory):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    results = []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        path = str(tmp_path_factory.mktemp(name) / "rows")
        stage(spark, docs, corpus).write.parquet(path)
        docs = spark.read.parquet(path)
        results.append(docs.orderBy("doc_id").collect())
    return results


def test_each_filter_removes_exactly_its_target_rows(outputs):
    filtered, deduplicated, decontaminated = (
        [row.doc_id for row in rows] for rows in outputs[:3]
    )
    assert filtered == sorted([0, 1, 2, *CLEAN, *COPIES, *NEAR_COPIES, *LEAKS])
    assert deduplicated == [*CLEAN, *LEAKS]
    assert decontaminated == [*CLEAN]


def test_mixing_samples_subset_and_sharding_preserves_rows(outputs):
    *_, decontaminated, mixed, sharded = outputs
    assert (
        set(mixed) < set(decontaminated) and 160 <= len(set(mixed)) == len(mixed) <= 166
    )
    assert [row[:-2] for row in sharded] == [tuple(row) for row in mixed]
    assert {row.shard for row in sharded} == set(range(8)) and all(
        map(kept_clashes, sharded)
    )


def test_end_to_end_run_matches_staged_run(spark, corpus, outputs):
    assert corpus_pipeline.run(spark, corpus).orderBy("doc_id").collect() == outputs[-1]


def test_worker_failures_do_not_change_output(spark, corpus, outputs):
    with losing_workers(spark):
        assert (
            corpus_pipeline.run(spark, corpus).orderBy("doc_id").collect()
            == outputs[-1]
        )


@pytest.mark.parametrize("hot_id", [7, None])
def test_texts_with_same_id_are_sampled_and_sharded_individually(spark, hot_id):
    rng = random.Random(2)
    docs = make_df(
        spark,
        [(hot_id, generate_text(rng, 10), "en", "src0", 0) for _ in range(100)],
        DOCUMENT_SCHEMA,
    )
    assert corpus_pipeline.mix(spark, docs, "").count() == 80
    first, second = (
        corpus_pipeline.shard(spark, docs.repartition(n_partitions), "").collect()
        for n_partitions in (1, 7)
    )
    assert set(first) == set(second)


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
