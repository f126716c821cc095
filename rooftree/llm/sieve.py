"""Semi and anti joins that use a Bloom filter to avoid shuffling non-matching documents.

The keys are aggregated into a Bloom filter of bounded size, which is broadcast. Rows it rejects
cannot match and are not shuffled. Only the remaining rows go through the exact join, so a saturated
filter hurts performance but never changes the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.columns import unique_column_name, with_lookup

# Maximum 64-bit words to broadcast. With 20 million keys, this rejects 94% of non-matching rows.
_WORDS = 2**21
_BITS_PER_KEY = 3


def bloom_semi_join(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return rows whose `key` is in `keys`, a single column of the same type that is read twice."""
    return _join(
        _apply_bloom_filter(df, key, keys, passing=True), key, keys, "left_semi"
    )


def bloom_anti_join(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return rows whose `key` is null or not in `keys`. Both inputs are read more than once."""
    false_positives = _join(
        _apply_bloom_filter(df, key, keys, passing=True), key, keys, "left_anti"
    )
    return _apply_bloom_filter(df, key, keys, passing=False).union(false_positives)


def _join(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    key_col = unique_column_name(df, "key")
    return df.join(keys.toDF(key_col), key == F.col(key_col), how)


def _word_and_bits(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    positions = (
        F.shiftright(key_hash, 32 + 6 * i).cast("int") for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return F.pmod(key_hash, F.lit(_WORDS)), reduce(lambda a, b: a.bitwiseOR(b), bits)


def _apply_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame, *, passing: bool
) -> DataFrame:
    bits_col = unique_column_name(df, "bits")
    word_index, mask = _word_and_bits(keys[0])
    bloom_filter = keys.groupBy(word_index.alias("key")).agg(
        F.bit_or(mask).alias(bits_col)
    )
    word_index, mask = _word_and_bits(key)
    might_contain = F.zeroifnull(bits_col).bitwiseAND(mask) == mask
    return (
        with_lookup(df, word_index, F.broadcast(bloom_filter))
        .where(might_contain == passing)
        .drop(bits_col)
    )
