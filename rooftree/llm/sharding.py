"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no lookup table is needed. Adding
a shard moves one row in `n + 1`, and only into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, IntegralType

from rooftree.llm.columns import unique_column_name, with_lookup

_MULTIPLIER = np.uint64(2862933555777941757)

# Total hash ranges used to number rows across all shards. This bounds the size of the offset table.
_N_HASH_RANGES = 2**16


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key, matching the published algorithm exactly."""
    shards = np.zeros(len(keys), np.int32)
    state = keys.astype(np.uint64)
    active = np.arange(len(keys))
    while len(active):
        state = state * _MULTIPLIER + 1
        targets = ((shards[active] + 1.0) * (2.0**31 / ((state >> 33) + 1))).astype(
            np.int64
        )
        in_range = targets < n_shards
        state, active = state[in_range], active[in_range]
        shards[active] = targets[in_range]
    return shards


def shard_of(df: DataFrame, key: str, n_shards: int) -> Column:
    """Compute each row's shard. Integer keys are used as is; others are hashed with `xxhash64`.

    All null keys map to the same shard.
    """
    if not 0 < n_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @F.arrow_udf(IntegerType())
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), n_shards))

    is_integral = isinstance(df.select(key).schema[0].dataType, IntegralType)
    return jump_hash_udf(
        F.zeroifnull(F.col(key).cast("long")) if is_integral else F.xxhash64(key)
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    identity: Sequence[Column | str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, the row's position within its shard.

    Slots are consecutive from 0, ordered by a seeded hash of the `identity` columns. Hash ranges are
    numbered in parallel, so neither a shard nor a hot key goes through a single task. Rows with equal
    identity do share a task, and get adjacent slots in unspecified order; if ids can be duplicated or
    null, add a hash of the text. Empty input returns an empty DataFrame. `df` is read twice and must
    return the same rows both times.
    """
    range_col = unique_column_name(df, "stretch")
    offset_col = unique_column_name(df, "offset")
    sort_hash = F.xxhash64(F.lit(seed), *identity)
    range_bits = max((_N_HASH_RANGES // max(n_shards, 1)).bit_length() - 1, 1)
    sharded = df.withColumns(
        {
            "shard": shard_of(df, key, n_shards),
            range_col: F.shiftright(sort_hash, 64 - range_bits),
        }
    )
    join_key = F.struct("shard", range_col)

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(range_col))
    counts = sharded.groupBy("shard", range_col).count()
    offsets = counts.select(
        join_key.alias("key"), (running_count - F.col("count")).alias(offset_col)
    )
    if n_shards << range_bits <= _N_HASH_RANGES:
        offsets = F.broadcast(offsets)

    row_number = F.row_number().over(
        Window.partitionBy("shard", range_col).orderBy(sort_hash, *identity)
    )
    numbered = with_lookup(sharded, join_key, offsets).withColumn(
        "slot", F.col(offset_col) + row_number - 1
    )
    return numbered.drop(range_col, offset_col)


def find_reassigned_rows(
    df: DataFrame, old_n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with `old_shard` and `shard`."""
    shard_columns = {
        "old_shard": shard_of(df, key, old_n_shards),
        "shard": shard_of(df, key, new_n_shards),
    }
    return df.withColumns(shard_columns).where(F.col("old_shard") != F.col("shard"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of `assign_shards` to a new directory, as `shard=N/part=M` in slot order."""
    part_col = unique_column_name(sharded, "part")
    with_part = sharded.withColumn(part_col, F.floor(F.col("slot") / rows_per_file))
    ordered = with_part.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    ordered.write.partitionBy("shard", part_col).parquet(path)
