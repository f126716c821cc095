"""Connected components and shortest paths of undirected graphs given as `source`, `target` rows."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import broadcast_if_small, clear_partitioning
from rooftree.workspace import materialize, scratch_tables

_HOPS_PER_CHECKPOINT = 4
_PASSES_PER_SEED = 3


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge once in each direction, dropping self-loops."""
    directions = [("source", "target"), ("target", "source")]
    pairs = F.array(
        *(
            F.struct(F.col(a).alias("source"), F.col(b).alias("target"))
            for a, b in directions
        )
    )
    return (
        edges.where(F.col("source") != F.col("target"))
        .select(F.inline(pairs))
        .distinct()
    )


def build_star_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Build edges from each group's minimum node to its other nodes.

    This gives the same connectivity as linking all pairs, with a linear number of edges.
    """
    hubs = (
        members.groupBy(group_col)
        .agg(F.min(node_col).alias("source"), F.max(node_col).alias("last"))
        .where(F.col("source") < F.col("last"))
    )
    return members.join(clear_partitioning(hubs), group_col).select(
        "source", F.col(node_col).alias("target")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component` (minimum node id) and component `size`.

    Each iteration contracts every node into the lowest-ordered of itself and its neighbours, and
    fully contracted components drop out. The first iterations order by node id, which immediately
    resolves stars centred on their minimum node. Later ones order by a periodically reseeded hash,
    so even a sorted chain shrinks by a constant fraction (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    with scratch_tables(edges.sparkSession, "components") as checkpoint:
        directed_edges = checkpoint(symmetrise_edges(edges))
        mappings = []
        for iteration in count():
            representatives = checkpoint(
                _choose_representatives(
                    directed_edges, seed=iteration // _PASSES_PER_SEED
                )
            )
            mappings.append(representatives)
            contracted = _relabel_nodes(
                _relabel_nodes(directed_edges, "source", representatives),
                "target",
                representatives,
            )
            directed_edges = checkpoint(
                contracted.where(F.col("source") != F.col("target")).distinct()
            )
            if directed_edges.isEmpty():
                break

        labelled = mappings.pop()
        if mappings:
            for mapping in reversed(mappings):
                labelled = _relabel_nodes(mapping, "leader", labelled)
            labelled = checkpoint(labelled)
        components = labelled.groupBy("leader").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        members = labelled.join(clear_partitioning(components), "leader")
        return materialize(members.select("node", "component", "size"))


def _choose_representatives(directed_edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        priority = F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0)
        return F.struct(priority.alias("place"), F.col(node_col).alias("node"))

    min_key = F.min(F.least(sort_key("source"), sort_key("target")))
    return directed_edges.groupBy(F.col("source").alias("node")).agg(
        min_key["node"].alias("leader")
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its representative, if it has one."""
    mapping = representatives.select(
        F.col("node").alias(node_col), F.col("leader").alias("_next")
    )
    relabelled = df.join(mapping, node_col, "left").withColumn(
        node_col, F.coalesce("_next", node_col)
    )
    return relabelled.drop("_next")


def compute_hop_distances(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each `node` reachable from a `node` in `origins`, with its minimum number of `hops`.

    Runs a breadth-first search until no new nodes are found.
    """
    directed_edges = broadcast_if_small(
        symmetrise_edges(edges).withColumnRenamed("source", "node")
    )
    visited = materialize(origins.select("node", F.lit(0).alias("hops")))
    hops = 0
    while not (frontier := visited.where(F.col("hops") == hops)).isEmpty():
        for _ in range(_HOPS_PER_CHECKPOINT):
            neighbours = frontier.join(directed_edges, "node")
            frontier = neighbours.select(
                F.col("target").alias("node"), (F.col("hops") + 1).alias("hops")
            ).distinct()
            visited = visited.unionByName(frontier)
        visited = materialize(visited.groupBy("node").agg(F.min("hops").alias("hops")))
        hops += _HOPS_PER_CHECKPOINT
    return visited
