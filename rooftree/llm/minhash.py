"""Near-duplicate text detection using weighted MinHash LSH over TF-IDF shingles.

Two texts match if they are similar under either of two IDF weightings: one scaled to the corpus and
one to the texts themselves. The second prevents a large group of duplicates from down-weighting the
shingles its texts share.

1. For each weighting, compute a signature by consistent weighted sampling and split it into bands.
   Skip texts with too much unique content to match anything. Collapse exact duplicates to one node.
2. Put nodes with the same band hash in one bucket, and deduplicate buckets with identical members.
3. Send each bucket's texts to one task, which computes exact weighted Jaccard similarities and
   returns a spanning forest of the matches. Large buckets are split into blocks first.
4. If a split bucket still has several clusters, compare each node outside its largest cluster with
   all other nodes, one tile (pair of blocks) at a time. This resolves every pair in a bucket while
   keeping the work linear for a very large group of near duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.characters import iter_chunks, mix64
from rooftree.llm.frequencies import (
    map_with_frequencies,
    pack_integers,
    unpack_integers,
)
from rooftree.llm.shingles import ShingleBags, shingle_bags, unit_weights
from rooftree.llm.sieve import bloom_semi_join, bloom_anti_join
from rooftree.llm.tiles import block_count, merge_clusters, assign_tiles
from rooftree.llm.weighted_sets import consistent_samples, weighted_jaccard_matrix
from rooftree.llm.words import null_to_empty
from rooftree.operators.graph import connected_components
from rooftree.operators.joins import clear_partitioning
from rooftree.workspace import Materializer, materialize, scratch_tables

# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
_TOLERANCE = 1e-9

# Per-row overhead in a batch on top of the text, mostly for the signature.
_ROW_BYTES = 256

_TEXT_KEY = ["node", "version"]


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    A pair with similarity `s` shares no bucket with probability `(1 - s^band_size)^n_bands`: 7 in
    100,000 at the default threshold. Shingles are counted in batches of about `lot_bytes` of text
    (see `frequencies`), which does not affect the results. A block holds about `block_bytes` of
    text or `block_texts` texts, whichever limit is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 24
    band_size: int = 5
    lot_bytes: int = 2**23
    block_bytes: int = 2**22
    block_texts: int = 2**10

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(vars(self).values()) <= 0:
            raise ValueError(
                "all settings must be positive, and the threshold at most 1"
            )


def text_classes(
    docs: DataFrame,
    settings: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster exact and near-duplicate documents, returning one row per id.

    `class_id` is the smallest id in the cluster, and `kept` is true for the document with that id.

    Identical texts always share a cluster, with null treated as empty. A text without words has no
    other matches, and one shorter than a shingle matches only texts with the same words. Rows that
    share an id count as one document, with the matches of all its texts. Rows with a null id are
    dropped, other columns are ignored, and empty input gives empty output. `docs` is read several
    times.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(doc_id).alias("id"), null_to_empty(text).alias("text")
    ).dropna()
    total_bytes = F.zeroifnull(F.sum(F.octet_length("text") + _ROW_BYTES))
    n_docs, n_bytes = texts.agg(F.count("*"), total_bytes).first()
    with scratch_tables(spark, "minhash") as store:
        texts = _deduplicate_with_counts(texts, store)
        signatures = store(
            _compute_signatures(
                texts, n_docs, n_bytes // settings.lot_bytes + 1, settings
            )
        )
        identical_texts = signatures.groupBy("digest", "version", "room", "buckets")
        representatives = store(identical_texts.agg(F.min("id").alias("node")))
        members = signatures.join(representatives, "digest")
        exact_edges = members.select(
            F.col("node").alias("source"), F.col("id").alias("target")
        )

        memberships = store(_build_bucket_memberships(representatives, settings))
        candidates = store(_get_candidate_texts(texts, signatures, memberships))
        clusters = _find_verified_clusters(
            candidates, memberships, exact_edges, n_docs, settings, store
        )
        ids = signatures.select(F.col("id").alias("node")).distinct()
        class_id = F.coalesce("component", "node")
        return materialize(
            ids.join(clusters, "node", "left").select(
                F.col("node").alias(doc_id),
                class_id.alias("class_id"),
                (class_id == F.col("node")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the smallest id in each `text_classes` cluster, unchanged.

    If several rows share that id, one is chosen by hash. Rows with a null id are all kept.
    """
    dropped_ids = (
        text_classes(docs, settings, doc_id, text).where(~F.col("kept")).select(doc_id)
    )
    id_counts = docs.select(F.col(doc_id).alias("id")).dropna().groupBy("id").count()
    duplicate_ids = materialize(id_counts.where(F.col("count") > 1).select("id"))
    unique_rows = bloom_anti_join(docs, F.col(doc_id), dropped_ids.union(duplicate_ids))
    if duplicate_ids.isEmpty():
        return unique_rows
    duplicate_rows = bloom_semi_join(
        docs, F.col(doc_id), duplicate_ids.subtract(dropped_ids)
    )
    duplicate_rows = duplicate_rows.select(
        F.col(doc_id).alias("id"), F.struct("*").alias("row")
    )
    deduplicated = duplicate_rows.groupBy("id").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _deduplicate_with_counts(texts: DataFrame, store: Materializer) -> DataFrame:
    """Deduplicate on (`id`, `text`) and add a `count`, shuffling only texts with duplicate ids."""
    duplicate_ids = store(
        texts.groupBy("id").count().where(F.col("count") > 1).select("id")
    )
    with_count = texts.withColumn("count", F.lit(1))
    if duplicate_ids.isEmpty():
        return with_count
    duplicate_counts = (
        bloom_semi_join(texts, F.col("id"), duplicate_ids).groupBy("id", "text").count()
    )
    return bloom_anti_join(with_count, F.col("id"), duplicate_ids).unionByName(
        duplicate_counts
    )


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _compute_signatures(
    texts: DataFrame, n_docs: int, n_batches: int, settings: MinHashConfig
) -> DataFrame:
    """Compute each row's text `digest`, effective size in a block (`room`) and LSH `buckets`.

    `version` is a short hash that distinguishes texts with the same id, so they can be shuffled
    independently. The shingle `frequencies` are kept for the verification step.
    """

    def compute_chunk_signatures(
        rows: pa.Table, bags: ShingleBags, frequencies: np.ndarray
    ) -> pa.Table:
        weightings = unit_weights(bags, frequencies, n_docs)
        signatures = [
            _compute_band_hashes(bags, idf, frequencies > 1, settings)
            for idf in weightings
        ]
        text_indices, bands = map(np.concatenate, zip(*signatures, strict=True))
        bands = bands[np.argsort(text_indices, kind="stable")]
        offsets = np.append(
            0, np.cumsum(np.bincount(text_indices, minlength=len(rows)))
        )
        bag_sizes = np.bincount(bags.owners, minlength=len(rows))
        return (
            rows.select(["id", "digest", "version", "room"])
            .append_column(
                "buckets", pa.ListArray.from_arrays(offsets, bands.view(np.int64))
            )
            .append_column(
                "frequencies",
                pack_integers(frequencies, np.append(0, np.cumsum(bag_sizes))),
            )
        )

    effective_bytes = F.greatest(
        F.octet_length("text"), F.lit(settings.block_bytes // settings.block_texts)
    )
    texts = texts.withColumns(
        {
            "digest": _digest(),
            "version": F.hash("text"),
            "room": effective_bytes.cast("long"),
        }
    )
    schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, digest binary, version int, room long, "
        "buckets array<long>, frequencies binary"
    )
    return map_with_frequencies(
        texts, settings.shingle_words, n_batches, compute_chunk_signatures, schema
    )


def _compute_band_hashes(
    bags: ShingleBags, idf: np.ndarray, is_shared: np.ndarray, settings: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each band's text index and hash, for texts that could match under these weights.

    The fraction of a text's weight in shared shingles (`is_shared`) is an upper bound on its
    similarity to any other text.
    """
    weights = bags.counts * idf
    total_weights = np.bincount(bags.owners, weights, bags.n_texts)
    shared_weights = np.bincount(bags.owners, weights * is_shared, bags.n_texts)
    can_match = shared_weights > total_weights * (settings.threshold - _TOLERANCE)
    shingle_mask = can_match[bags.owners]
    n_samples = settings.n_bands * settings.band_size
    samples = consistent_samples(
        bags.where(shingle_mask), weights[shingle_mask], n_samples
    )
    bands = mix64(samples[can_match]).reshape(-1, settings.band_size).sum(axis=1)
    return np.repeat(np.flatnonzero(can_match), settings.n_bands), bands


def _build_bucket_memberships(
    representatives: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return one row per text in each multi-text `bucket`, with its `room` and `n_blocks`."""
    bucket = F.explode(F.array_distinct("buckets")).alias("bucket")
    memberships = representatives.select(*_TEXT_KEY, "room", bucket)
    # Sum the hashes to fingerprint a bucket's members without collecting them.
    fingerprint = F.sum(F.xxhash64(*_TEXT_KEY).cast("decimal(20, 0)"))
    buckets = (
        memberships.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.sum("room").alias("room"),
            fingerprint.alias("roster"),
        )
        .where(F.col("size") > 1)
        .groupBy("roster", "size", "room")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket", block_count(F.col("room"), settings.block_bytes).alias("n_blocks")
        )
    )
    return memberships.join(buckets, "bucket")


def _get_candidate_texts(
    texts: DataFrame, signatures: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return each `text` of the nodes in `memberships`, with its shingle `frequencies`."""
    candidates = bloom_semi_join(
        texts, F.col("id"), memberships.select("node").distinct()
    )
    candidates = candidates.withColumn("digest", _digest()).join(
        signatures, ["id", "digest"]
    )
    return candidates.select(
        F.col("id").alias("node"), "version", "text", "frequencies"
    )


def _find_verified_clusters(
    candidates: DataFrame,
    memberships: DataFrame,
    exact_edges: DataFrame,
    n_docs: int,
    settings: MinHashConfig,
    store: Materializer,
) -> DataFrame:
    """Find connected components over exact-duplicate edges and verified matches within buckets."""

    def find_edges(tiled: DataFrame) -> DataFrame:
        return _verify(tiled.distinct().join(candidates, _TEXT_KEY), n_docs, settings)

    block = F.pmod(F.xxhash64("bucket", *_TEXT_KEY), "n_blocks")
    blocks = memberships.select(
        *_TEXT_KEY, "bucket", block.alias("low"), block.alias("high")
    )
    clusters = connected_components(find_edges(blocks).unionByName(exact_edges))

    pending_tiles = store(
        _build_cross_cluster_tiles(
            memberships.where(F.col("n_blocks") > 1), clusters, settings
        )
    )
    if pending_tiles.isEmpty():
        return clusters
    known_edges = clusters.select(
        F.col("component").alias("source"), F.col("node").alias("target")
    )
    return connected_components(find_edges(pending_tiles).unionByName(known_edges))


def _build_cross_cluster_tiles(
    memberships: DataFrame, classes: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Build tiles covering every node pair in a bucket, except pairs within its largest cluster."""
    memberships = memberships.join(classes, "node", "left").withColumn(
        "class", F.coalesce("component", "node")
    )
    largest_cluster = F.max(F.struct("room", "class"))
    multi_cluster_buckets = (
        memberships.groupBy("bucket", "class")
        .agg(F.sum("room").alias("room"))
        .groupBy("bucket")
        .agg(
            largest_cluster["class"].alias("largest"),
            block_count(
                F.sum("room") - largest_cluster["room"], settings.block_bytes
            ).alias("n_inner"),
            block_count(largest_cluster["room"], settings.block_bytes).alias("n_outer"),
        )
        .where(F.col("n_inner") > 0)
    )
    is_outside_largest = F.col("class") != F.col("largest")
    tiles = assign_tiles(
        F.xxhash64(*_TEXT_KEY), is_outside_largest, F.col("n_inner"), F.col("n_outer")
    )
    tiled = memberships.join(
        clear_partitioning(multi_cluster_buckets), "bucket"
    ).select(*_TEXT_KEY, "bucket", F.inline(tiles))
    # Skip diagonal tiles: a task compares all its texts, so other tiles cover within-block pairs.
    return tiled.where(F.col("low") < F.col("high")).drop("in_low")


def _verify(tiled: DataFrame, n_docs: int, settings: MinHashConfig) -> DataFrame:
    """Compute exact similarities within each tile and return a spanning forest of the matches."""
    shingle_size = settings.shingle_words
    threshold = settings.threshold

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        bags = ShingleBags.joined(
            [shingle_bags(chunk, shingle_size) for chunk in iter_chunks(tile["text"])]
        )
        roots = np.arange(len(tile))
        for idf in unit_weights(bags, unpack_integers(tile["frequencies"]), n_docs):
            if roots.any():
                is_similar = (
                    weighted_jaccard_matrix(bags, idf) >= threshold - _TOLERANCE
                )
                merge_clusters(roots, *np.nonzero(np.triu(is_similar, 1)))
        edges = pa.table({"source": tile["node"].take(roots), "target": tile["node"]})
        return edges.filter(roots != np.arange(len(tile)))

    node_type = tiled.schema["node"].dataType.simpleString()
    return tiled.groupBy("bucket", "low", "high").applyInArrow(
        build_spanning_forest, f"source {node_type}, target {node_type}"
    )
