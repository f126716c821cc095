"""Pairwise comparison within groups of any size, in bounded tasks and without emitting all pairs.

Each group is hash-partitioned into blocks. A tile is a pair of blocks whose rows are compared by one
task. The task returns a spanning forest of its matches, which preserves their connected components.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def block_count(total_size: Column, block_size: int) -> Column:
    """Return the number of blocks needed to hold `total_size`."""
    return F.ceil(total_size / block_size).cast("int")


def assign_tiles(
    row_hash: Column,
    is_inner: Column,
    n_inner: Column,
    n_outer: Column,
    among_inner: Column | bool = True,
) -> Column:
    """Return the tiles a row belongs to: blocks `low` and `high`, and whether the row is `in_low`.

    A group has `n_inner` blocks of inner rows (`is_inner`), followed by `n_outer` blocks of outer
    rows. Inner rows are compared with all outer rows, and with each other if `among_inner` is true.
    Outer rows are never compared with each other. `row_hash` determines the row's block.
    """
    block = F.when(is_inner, F.pmod(row_hash, n_inner)).otherwise(
        n_inner + F.pmod(row_hash, n_outer)
    )
    start = F.when(is_inner & ~F.lit(among_inner), n_inner).otherwise(0)
    end = F.when(is_inner, n_inner + n_outer).otherwise(n_inner)
    return F.transform(
        F.when(start < end, F.sequence(start, end - 1)),
        lambda other_block: F.struct(
            F.least(block, other_block).alias("low"),
            F.greatest(block, other_block).alias("high"),
            (block <= other_block).alias("in_low"),
        ),
    )


def merge_clusters(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the row pairs, updating `roots` in place to the smallest index in each row's cluster."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
