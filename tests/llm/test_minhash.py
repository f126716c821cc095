"""Test weighted MinHash against all-pairs weighted Jaccard similarity in pure Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import log
from statistics import median_high

import numpy as np
import pyarrow as pa
import pytest

from rooftree.llm import minhash
from rooftree.llm.characters import mix64
from rooftree.llm.frequencies import unpack_integers
from rooftree.llm.minhash import MinHashConfig, drop_near_duplicates, text_classes
from rooftree.llm.shingles import (
    ShingleBags,
    idf_weights,
    relative_idf_weights,
    shingle_bags,
)
from rooftree.llm.weighted_sets import consistent_samples, weighted_jaccard_matrix
from tests.llm.support import (
    apply_random_edits,
    make_df,
    kept_clashes,
    label_connected_components,
    generate_text,
    add_conflicting_columns,
)


def tf_idf(texts: list[str], relative: bool = False) -> list[dict]:
    bags = []
    for words in map(str.split, texts):
        bags.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        )
    doc_freq = Counter(shingle for bag in bags for shingle in bag)
    weights = []
    for bag in bags:
        idf = {s: 1 + log(len(texts) / doc_freq[s]) for s in bag}
        if relative:
            median_idf = median_high(idf.values())
            idf = {s: min(value / median_idf, 1) for s, value in idf.items()}
        weights.append({s: count * idf[s] for s, count in bag.items()})
    return weights


def jaccard(left: dict, right: dict) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def reference_duplicate_clusters(
    texts: list[str], config: MinHashConfig
) -> dict[int, int]:
    edges = [
        (a, b)
        for weights in (tf_idf(texts), tf_idf(texts, relative=True))
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(weights[a], weights[b]) >= config.threshold
    ]
    return label_connected_components(range(len(texts)), edges)


def classes(spark, texts: list[str], config: MinHashConfig) -> dict[int, int]:
    rows = text_classes(make_df(spark, enumerate(texts)), config).collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return {row.doc_id: row.class_id for row in rows}


def generate_near_duplicates(seed: int, n_groups: int) -> list[str]:
    """Generate edit chains around the threshold, some with a shared footer or repeated phrase."""
    rng, texts = random.Random(seed), []
    footer = generate_text(rng, 15)
    for _ in range(n_groups):
        text = generate_text(
            rng, rng.randint(40, 150)
        ) + f" {generate_text(rng, 6)}" * rng.randint(0, 4)
        for _ in range(rng.randint(1, 6)):
            text = apply_random_edits(rng, text, rng.randint(0, 3))
            texts.append(f"{text} {footer}" if rng.random() < 0.5 else text)
    rng.shuffle(texts)
    return texts


def test_sample_collision_rate_matches_weighted_jaccard():
    rng = np.random.default_rng(1)
    weights = rng.choice([0, 0.3, 1, 1, 1, 2, 7.5], size=(6, 40))
    weights[1], weights[2] = 2 * weights[0], weights[0] > 0
    doc_indices, elements = np.nonzero(weights)
    bags = ShingleBags(
        6, doc_indices, mix64(elements + 1), np.ones(len(doc_indices), int)
    )
    samples = consistent_samples(bags, weights[doc_indices, elements], 6000)
    for a, b in combinations(range(6), 2):
        expected = (
            np.minimum(*weights[[a, b]]).sum() / np.maximum(*weights[[a, b]]).sum()
        )
        assert (samples[a] == samples[b]).mean() == pytest.approx(expected, abs=0.025)


@pytest.mark.parametrize("n_lots", [1, 7, 300])
def test_weights_and_similarities_are_exact_for_any_batch_count(spark, n_lots):
    texts = generate_near_duplicates(2, 20)
    df = make_df(
        spark, [*enumerate(texts), *[(0, texts[0])] * 3], "id long, text string"
    )
    n_docs = len(texts) + 3
    signatures = minhash._compute_signatures(
        df.groupBy("id", "text").count(), n_docs, n_lots, MinHashConfig()
    )
    frequencies = unpack_integers(signatures.toArrow().sort_by("id")["frequencies"])
    actual = weighted_jaccard_matrix(
        shingle_bags(pa.array(texts), 5), idf_weights(frequencies, n_docs)
    )
    expected = [
        jaccard(*pair) for pair in combinations(tf_idf(texts + texts[:1] * 3)[:-3], 2)
    ]
    assert actual[np.triu_indices(len(texts), 1)] == pytest.approx(expected)


def test_rare_footers_stay_downweighted_among_millions_of_shingles(spark):
    rng = random.Random(8)
    body = generate_text(rng, 704)
    footers = [generate_text(rng, 100), generate_text(rng, 100)]
    texts = [f"{body} {footer}" for footer in footers]
    texts += [f"{generate_text(rng, 100)} {footer}" for footer in footers * 3]
    # These synthetic number sequences share no shingles with any other text.
    filler = [" ".join(map(str, range(n * 10**5, (n + 1) * 10**5))) for n in range(22)]
    expected = reference_duplicate_clusters(
        texts + [text[:100] for text in filler], MinHashConfig()
    )
    assert expected[1] == 0
    assert classes(spark, texts + filler, MinHashConfig()) == expected


def test_similarities_are_exact_with_relative_idf_weights():
    texts = generate_near_duplicates(9, 20)
    texts += texts[:3] * 10
    bags = shingle_bags(pa.array(texts), 5)
    _, inverse, frequencies = np.unique(
        bags.shingles, return_inverse=True, return_counts=True
    )
    actual = weighted_jaccard_matrix(
        bags, relative_idf_weights(bags, idf_weights(frequencies[inverse], len(texts)))
    )
    expected = [
        jaccard(*pair) for pair in combinations(tf_idf(texts, relative=True), 2)
    ]
    assert actual[np.triu_indices(len(texts), 1)] == pytest.approx(expected)


def test_near_duplicate_detection_is_independent_of_cluster_size(spark):
    rng, texts, expected = random.Random(10), [], []
    for n_copies in (1, 30, 600):
        original, original_id = generate_text(rng, 200), len(texts)
        texts += [
            original,
            *(apply_random_edits(rng, original, 4) for _ in range(n_copies)),
        ]
        expected += [original_id] * (1 + n_copies) + [len(texts)]
        texts.append(apply_random_edits(rng, original, 12))
    assert classes(spark, texts, MinHashConfig()) == dict(enumerate(expected))


def test_long_boilerplate_does_not_merge_or_split_clusters(spark):
    rng = random.Random(11)
    footer = generate_text(rng, 110)
    bodies = [generate_text(rng, 100) for _ in range(300)]
    texts = [*(f"{body} {footer}" for body in bodies), bodies[0]]
    assert classes(spark, texts, MinHashConfig()) == dict(enumerate([*range(300), 0]))


def test_handles_texts_without_shingles(spark):
    assert classes(spark, ["", "?!", "?!"], MinHashConfig(lot_bytes=100)) == {
        0: 0,
        1: 1,
        2: 1,
    }


def test_clusters_match_brute_force(spark):
    texts = generate_near_duplicates(3, 80)
    expected = reference_duplicate_clusters(texts, MinHashConfig())
    assert 80 < len(set(expected.values())) < len(set(texts))
    assert classes(spark, texts, MinHashConfig()) == expected


def test_splitting_hot_bucket_into_small_blocks_preserves_clusters(spark, as_if_large):
    rng = random.Random(4)
    original = generate_text(rng, 300)
    variants = [apply_random_edits(rng, original, 3) for _ in range(40)]
    texts = [
        *variants,
        *(f"{text} again" for text in variants),
        *[original] * 60,
        *generate_near_duplicates(5, 10),
    ]
    config = MinHashConfig(threshold=0.9, n_bands=5, band_size=1, block_texts=6)
    assert classes(spark, texts, config) == reference_duplicate_clusters(texts, config)


def test_hot_doc_id_does_not_skew_verification_tasks(spark, monkeypatch):
    original_verify, tile_sizes = minhash._verify, []

    def verify_spy(tiled_df, *args):
        tiles = tiled_df.groupBy("bucket", "low", "high").count()
        tile_sizes.extend(tile["count"] for tile in tiles.collect())
        return original_verify(tiled_df, *args)

    monkeypatch.setattr(minhash, "_verify", verify_spy)
    rng = random.Random(7)
    texts = [generate_text(rng, 200) for _ in range(100)]
    rows = [(50, text) for text in texts] + [
        (n, apply_random_edits(rng, texts[n], 1)) for n in range(10, 20)
    ]
    rows += [(1, generate_text(rng, 200))] * 300
    actual = text_classes(make_df(spark, rows)).select("doc_id", "class_id").collect()
    assert dict(actual) == {1: 1, 50: 10} | dict.fromkeys(range(10, 20), 10)
    assert tile_sizes == [2] * 10


def test_handles_edge_case_rows(spark):
    rng = random.Random(6)
    long_text = generate_text(rng, 250_000)
    texts = [
        None,
        "",
        "?!",
        "?!",
        "...",
        "Élan, VITAL",
        "élan vital",
        "élan vital now",
        long_text,
    ]
    texts += [
        apply_random_edits(rng, long_text, 50),
        long_text[: len(long_text) // 2] + " " + generate_text(rng, 120_000),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (6, texts[6]), (None, "?!")]
    docs = add_conflicting_columns(make_df(spark, rows), "kept", "class_id", "count")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    deduplicated = deduplicated.drop("text").collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [0, 2, 4, 5, 7, 8, 10, None]
    )
    assert all(map(kept_clashes, deduplicated))


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []
