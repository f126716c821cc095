"""Helpers for many-to-one joins that tolerate key skew and growth of the small side.

The usual `df.join(df.groupBy(key).agg(...), key)` is vulnerable to skew: the aggregate is already
partitioned by the join key, Spark reuses that partitioning, and adaptive query execution (AQE) can
no longer split the skewed partition. `broadcast_if_small` and `clear_partitioning` both return a
side with no partitioning to reuse, so a shuffle join has to add its own exchange.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from rooftree.workspace import materialize

_FIELD_BYTES = 8
_FILTER_WORDS = 2**19
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** _SIZE_UNITS.index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df`, uncompressed, is within the broadcast threshold. Triggers a Spark job."""
    row_bytes = F.lit(_FIELD_BYTES * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its measured size is within the threshold.

    Intended for aggregates that are expected to be small, such as one row per borough or station,
    so the other side avoids a shuffle. Larger inputs use a shuffle join with skew handling.
    """
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the partitioning of `df` from the planner so a shuffle join can split skewed partitions.

    Passing the rows through a generator expression is sufficient. The result stays lazy, and Spark
    still broadcasts it if it is below the threshold.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` may be in `keys_df`, without shuffling `df`.

    Eagerly builds a Bloom filter of bounded size and broadcasts it. Rows with the same key are
    kept or dropped together. The false positive rate grows with the number of keys, so use this
    only as an optimisation where extra keys cannot affect the result.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    bit_positions = (F.shiftright(key_hash, offset).cast("int") for offset in (32, 40))
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on `keys` between two aliased DataFrames."""
    return reduce(
        and_,
        (F.equal_null(f"{left_alias}.{key}", f"{right_alias}.{key}") for key in keys),
    )


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with a null-safe match on all columns of `keys_df`."""
    condition = null_safe_join_condition("offered", "keys", keys_df.columns)
    return df.alias("offered").join(keys_df.alias("keys"), condition, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` without a null-safe match on all columns of `keys_df`."""
    condition = null_safe_join_condition("offered", "keys", keys_df.columns)
    return df.alias("offered").join(keys_df.alias("keys"), condition, "left_anti")
