"""Near-duplicate detection for embeddings, using an exact range join in metric space.

For unit vectors, cosine similarity of at least `t` means a distance of at most `r = sqrt(2 - 2t)`.
Each vector is assigned to the cell of its nearest pivot, its home cell. By the triangle inequality,
it can only have neighbours in cells whose pivot is at most `2r` further away than its own. It is
replicated only to those cells, and each cell is joined independently (Das Sarma, He and Chaudhuri,
"ClusterJoin", 2014). Replication between two cells goes in one direction only, so each pair is
compared at most once. Oversized cells are split into tiles.

Duplicates take linear time. Identical vectors are deduplicated before the join, and the vectors in
a cell's core (within `r / 2` of the pivot) are all linked to each other without being compared.

There are no false negatives, but pruning depends on the data: unclustered high-dimensional vectors
are replicated to nearly all cells, and the join then takes quadratic time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.columns import with_fields
from rooftree.llm.tiles import block_count, merge_clusters, assign_tiles
from rooftree.operators.graph import connected_components
from rooftree.operators.joins import clear_partitioning
from rooftree.workspace import materialize, scratch_tables

# Prevents rounding errors from pruning a cell with a neighbour or wrongly linking uncompared pairs.
_TOLERANCE = 1e-6
_DOT_PRODUCTS_PER_BATCH = 2**19


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    cell_size: int = 4096,
    max_pivots: int = 8192,
    max_values: int = 2**22,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Cluster vectors by linking pairs with double-precision cosine similarity >= `threshold`.

    Returns one row per id with `n_links` (number of direct neighbours), `component_id` (the minimum
    id in its connected component) and `kept` (whether that is its own id). One pivot is sampled per
    `cell_size` distinct vectors, up to `max_pivots`. Regardless of dimension, the pivots and each
    block of a tile hold at most about `max_values` numbers. These three settings affect only
    performance, not the result.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Rows are deduplicated by id, keeping the
    minimum valid vector. Rows with a null id are dropped, and other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    inputs = vectors.select(
        F.col(vec_id).alias("id"), _null_if_invalid(embedding).alias("vector")
    )
    with scratch_tables(vectors.sparkSession, "embeddings") as store:
        deduped = store(
            inputs.dropna(subset="id")
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        by_vector = deduped.dropna().groupBy("vector")
        points = store(
            by_vector.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        )

        n_points, max_dim = points.agg(F.count("*"), F.max(F.size("vector"))).first()
        max_vectors = max(max_values // (max_dim or 1), 1)
        n_pivots = min(math.ceil(n_points / cell_size), max_pivots, max_vectors)
        pivots = (
            points.orderBy(F.xxhash64("node"), "node")
            .limit(n_pivots)
            .toArrow()["vector"]
        )
        routed = store(
            _route_to_cells(
                points, merge_pivots(_l2_normalize(pivots), threshold), threshold
            )
        )
        routed = _demote_small_cores(routed, cell_size // 4)
        tile_links = _join_cells(routed, min(2 * cell_size, max_vectors), threshold)
        all_links = store(tile_links.union(_core_links(routed)))

        degrees = all_links.groupBy("node").agg(F.sum("links").alias("links"))
        edges = all_links.select(
            F.col("leader").alias("source"), F.col("node").alias("target")
        )
        nodes = points.join(degrees, "node", "left").join(
            connected_components(edges), "node", "left"
        )
        linked = nodes.where((F.col("copies") > 1) | F.col("links").isNotNull())
        component = F.coalesce("component", "node", "id")
        return materialize(
            deduped.join(linked, "vector", "left").select(
                F.col("id").alias(vec_id),
                (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                    "n_links"
                ),
                component.alias("component_id"),
                (component == F.col("id")).alias("kept"),
            )
        )


def merge_pivots(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Merge similar sampled unit vectors into their centroid, so each cluster gets one cell."""
    centroids = [sample[:0]]
    while len(sample):
        is_similar = sample @ sample[0] >= max(threshold, 0.5) - _TOLERANCE
        total = sample[is_similar].sum(axis=0, keepdims=True)
        centroids.append(total / np.linalg.norm(total))
        sample = sample[~is_similar]
    return np.concatenate(centroids)


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each unit vector's home cell, core flag, and mask of cells to replicate it to."""
    radius = math.sqrt(2 - 2 * threshold)
    dim = min(unit_vectors.shape[1], pivots.shape[1])
    distances = _pairwise_distances(unit_vectors[:, :dim], pivots[:, :dim])
    home = distances.argmin(axis=1)
    home_distance = distances.min(axis=1, keepdims=True)
    in_range = distances - home_distance <= 2 * radius + _TOLERANCE
    # Tighter bound for Euclidean space: the hyperplane bisecting the two pivots must be in range.
    pivot_distances = _pairwise_distances(pivots[home], pivots)
    in_range &= (
        distances**2 - home_distance**2 <= 2 * radius * pivot_distances + _TOLERANCE
    )
    source = home[:, None]
    target = np.arange(len(pivots))
    can_replicate = (source != target) & (
        (source < target) == ((source + target) % 2 == 1)
    )
    return (
        home,
        home_distance[:, 0] <= radius / 2 - _TOLERANCE,
        in_range & can_replicate,
    )


def _null_if_invalid(vector: str) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), F.col(vector))


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the L2-normalized vectors as rows of a float64 matrix, zero-padding shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def _route_to_cells(
    points: DataFrame, pivots: np.ndarray, threshold: float
) -> DataFrame:
    """Add each point's `home` cell, `in_core` flag, and the cells to replicate it to (`visits`)."""
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("home int, in_core boolean, visits array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        routes = []
        batch_size = max(_DOT_PRODUCTS_PER_BATCH // len(broadcast_pivots.value), 1)
        for start in range(0, len(vectors), batch_size):
            unit_vectors = _l2_normalize(vectors[start : start + batch_size])
            home, in_core, cell_mask = assign_cells(
                unit_vectors, broadcast_pivots.value, threshold
            )
            offsets = np.concatenate([[0], np.cumsum(cell_mask.sum(axis=1))])
            targets = pa.ListArray.from_arrays(
                offsets, np.nonzero(cell_mask)[1].astype(np.int32)
            )
            fields = [pa.array(home, pa.int32()), pa.array(in_core), targets]
            routes.append(
                pa.StructArray.from_arrays(fields, ["home", "in_core", "visits"])
            )
        return pa.concat_arrays(routes)

    return with_fields(points, route("vector"))


def _demote_small_cores(routed: DataFrame, min_size: int) -> DataFrame:
    """Clear `in_core` for cores too small to justify shuffling the cell's replicas twice."""
    sizes = routed.where("in_core").groupBy("home").count()
    # Collects at most one row per pivot to the driver.
    large_cores = [cell for cell, size in sizes.collect() if size >= min_size]
    return routed.withColumn(
        "in_core", F.col("in_core") & F.col("home").isin(large_cores)
    )


def _core_links(routed: DataFrame) -> DataFrame:
    """Return each core `node`, its core's minimum node (`leader`) and in-core degree (`links`)."""
    members = routed.where("in_core").select(
        "node",
        "copies",
        F.struct("home", F.size("vector").alias("width")).alias("core"),
    )
    cores = members.groupBy("core").agg(
        F.min("node").alias("leader"), F.sum("copies").alias("size")
    )
    degree = (F.col("size") - F.col("copies")).alias("links")
    return members.join(clear_partitioning(cores), "core").select(
        "node", "leader", degree
    )


def _replicate_to_tiles(routed: DataFrame, block_size: int) -> DataFrame:
    """Replicate each point to every tile in which it is compared.

    Each cell is joined in two phases. Phase 1 compares its non-core home points with all of its
    points. Phase 2 compares its core with the replicas from other cells.
    """
    exploded = routed.withColumn(
        "cell", F.explode(F.array_append("visits", F.col("home")))
    )
    is_replica = F.col("cell") != F.col("home")
    is_non_core_home = ~is_replica & ~F.col("in_core")
    phases = F.when(is_non_core_home, F.lit([1])).otherwise(F.lit([1, 2]))
    exploded = exploded.withColumn("phase", F.explode(phases)).withColumn(
        "width", F.size("vector")
    )
    is_first_phase = F.col("phase") == 1
    is_inner = F.when(is_first_phase, is_non_core_home).otherwise(~is_replica)
    blocks = exploded.groupBy("cell", "phase").agg(
        block_count(F.count_if(is_inner), block_size).alias("n_inner"),
        block_count(F.count_if(~is_inner), block_size).alias("n_outer"),
    )
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    tiles = assign_tiles(
        F.xxhash64("node"), is_inner, n_inner, n_outer, among_inner=is_first_phase
    )
    # Broadcast the block counts, which have at most two rows per pivot.
    return exploded.join(F.broadcast(blocks), ["cell", "phase"]).select(
        "cell", "phase", "width", F.inline(tiles), "node", "copies", "vector"
    )


def _join_cells(routed: DataFrame, block_size: int, threshold: float) -> DataFrame:
    """Per tile, return each linked `node`, its component minimum (`leader`) and `links` count."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        copies = tile["copies"].to_numpy()
        degrees = np.zeros(len(tile), np.int64)
        leaders = np.arange(len(tile))
        for left, right in _iter_similar_pairs(tile, threshold):
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            merge_clusters(leaders, left, right)
        columns = {
            "node": tile["node"],
            "leader": tile["node"].take(leaders),
            "links": degrees,
        }
        return pa.table(columns).filter(degrees > 0)

    node_type = routed.schema["node"].dataType.simpleString()
    tiles = _replicate_to_tiles(routed, block_size).groupBy(
        "cell", "phase", "width", "low", "high"
    )
    return tiles.applyInArrow(
        join_tile, f"node {node_type}, leader {node_type}, links long"
    )


def _iter_similar_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of similar row pairs across a tile's two blocks, or within its only block.

    A single-precision prefilter drops rows that miss the threshold by more than the rounding error
    bound. The remaining candidates are verified in double precision.
    """
    unit_vectors = _l2_normalize(tile["vector"])
    in_low = tile["in_low"].to_numpy()
    is_self_join = tile["low"][0] == tile["high"][0]
    low = np.flatnonzero(in_low)
    high = low if is_self_join else np.flatnonzero(~in_low)
    error_bound = (unit_vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)
    high_vectors = unit_vectors[high].astype(np.float32)
    batch_size = max(_DOT_PRODUCTS_PER_BATCH // max(len(high), 1), 1)
    for start in range(0, len(low), batch_size):
        batch = low[start : start + batch_size]
        offset = start if is_self_join else 0
        approx_similarity = (
            unit_vectors[batch].astype(np.float32) @ high_vectors[offset:].T
        )
        candidates = high[offset:][
            approx_similarity.max(axis=0) >= threshold - error_bound
        ]
        left, right = np.nonzero(
            unit_vectors[batch] @ unit_vectors[candidates].T >= threshold
        )
        left, right = batch[left], candidates[right]
        yield (
            (left[left < right], right[left < right]) if is_self_join else (left, right)
        )
