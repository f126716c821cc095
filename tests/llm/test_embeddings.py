"""Embedding similarity join tests, checked against an all-pairs comparison in NumPy."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftree.llm import embeddings
from rooftree.llm.embeddings import assign_cells, cluster_embeddings
from tests.llm.support import (
    make_df,
    label_connected_components,
    add_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_semantic_dedup(vectors: np.ndarray, threshold: float) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= threshold
    np.fill_diagonal(adjacency, False)
    component_ids = label_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def classes(spark, vectors: np.ndarray, **options) -> list[tuple]:
    df = make_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    return sorted(map(tuple, cluster_embeddings(df, **options).collect()))


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.995), (7, 0.9)])
def test_links_across_cell_boundaries_match_brute_force(spark, dimensions, threshold):
    vectors = np.random.default_rng(dimensions).normal(size=(1200, dimensions))
    assert classes(
        spark, vectors, threshold=threshold, cell_size=40
    ) == reference_semantic_dedup(vectors, threshold)


@pytest.mark.parametrize("max_pivots", [3, 40])
def test_counts_all_links_in_skewed_groups_of_exact_and_near_duplicates(
    spark, as_if_large, max_pivots
):
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=16)
    near_duplicates = centroid + rng.choice(
        [0.05, 0.2, 0.33, 0.45], (600, 1)
    ) * rng.normal(size=(600, 16))
    vectors = rng.permutation(
        [*near_duplicates, *[centroid] * 300, *rng.normal(size=(300, 16))]
    )
    assert classes(
        spark, vectors, cell_size=30, max_pivots=max_pivots
    ) == reference_semantic_dedup(vectors, 0.9)


def test_clusters_large_near_duplicate_group_without_pairwise_comparison(spark):
    size = 200_000
    vector = F.array(F.lit(1.0), F.col("id") / size / 10, F.sin("id") / 20)
    near_duplicates = spark.range(size).select(
        F.col("id").alias("vec_id"), vector.alias("embedding")
    )
    counts = (
        cluster_embeddings(near_duplicates).groupBy("n_links", "component_id").count()
    )
    assert counts.collect() == [(size - 1, 0, size)]


def test_high_dimensional_vectors_use_fewer_pivots_and_smaller_blocks_with_same_links(
    spark,
):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(20, 512)), 6, axis=0) + rng.normal(
        0, 1 / 3, (120, 512)
    )
    with patch.object(
        embeddings, "_join_cells", wraps=embeddings._join_cells
    ) as join_spy:
        actual = classes(spark, vectors, cell_size=6, max_values=8 * 512)
    assert join_spy.call_args.args[1] == 8
    assert actual == reference_semantic_dedup(vectors, 0.9)


def test_resolves_near_threshold_cosines_beyond_float32_precision(spark):
    rng = np.random.default_rng(4)
    anchors = l2_normalize(rng.normal(size=(200, 64)))
    noise = rng.normal(size=(200, 64))
    orthogonal = l2_normalize(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosines = 0.9 + np.resize([1e-12, -1e-12], (200, 1))
    neighbors = cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal
    actual = classes(spark, np.concatenate([anchors, neighbors]))
    assert [n_links for _, n_links, *_ in actual] == [1, 0] * 200


def test_clustered_vectors_probe_few_cells():
    rng = np.random.default_rng(2)
    pivots = l2_normalize(rng.normal(size=(100, 64)))
    vectors = l2_normalize(
        np.repeat(pivots, 10, axis=0) + 0.04 * rng.normal(size=(1000, 64))
    )
    primary_cells, _, probe_mask = assign_cells(vectors, pivots, 0.9)
    assert (primary_cells == np.arange(1000) // 10).all()
    assert probe_mask.mean() < 0.01


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
    ]
    rows += [
        (21, [1e300, 1e299]),
        (22, [1e-300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
    ]
    result = cluster_embeddings(
        add_conflicting_columns(
            make_df(spark, rows, EMBEDDING_SCHEMA), "n_links", "vector"
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 23, 24)]
    linked = [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert sorted(map(tuple, result.collect())) == sorted(singletons + linked)


def test_handles_empty_table(spark):
    assert cluster_embeddings(make_df(spark, [], EMBEDDING_SCHEMA)).collect() == []
