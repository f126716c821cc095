"""Compute the exact document frequency of each shingle and join it back to the source texts.

1. Hash-partition the texts into batches of a few megabytes (the `lot` column).
2. Count shingles within each batch and shuffle the packed partial counts to one shard per hash
   range. This limits skew: even a shingle found in every text reaches its shard once per batch.
3. Sum the counts in each shard and return the totals in the order the batch sent its shingles.

Batches and shards grow in number with the corpus, not in size, and nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.characters import iter_chunks, run_starts
from rooftree.llm.shingles import ShingleBags, shingle_bags

_LENGTH_BYTES = 4


def map_with_frequencies(
    texts: DataFrame,
    shingle_size: int,
    n_batches: int,
    map_fn: Callable[[pa.Table, ShingleBags, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to each chunk of rows, its shingle bags and their document frequencies.

    `texts` must be unique on (`id`, `text`), with a `count` of the documents each row represents.
    """

    def build_chunk_bags(batch: pa.Table) -> list[ShingleBags]:
        return [
            shingle_bags(chunk, shingle_size) for chunk in iter_chunks(batch["text"])
        ]

    def count_shingles(batch: pa.Table) -> pa.Table:
        bags = ShingleBags.joined(build_chunk_bags(batch))
        shingles, inverse = np.unique(bags.shingles, return_inverse=True)
        counts = np.bincount(inverse, batch["count"].to_numpy()[bags.owners])
        shards = ((shingles >> 32) * np.uint64(n_batches) >> 32).astype(np.int64)
        starts = run_starts(shards)
        offsets = np.append(starts, len(shards))
        return pa.table(
            {
                "sender": pa.repeat(batch["lot"][0], len(starts)),
                "shard": shards[starts],
                "shingles": pack_integers(shingles, offsets),
                "counts": pack_integers(counts, offsets),
            }
        )

    def map_batch(batch: pa.Table, shard_totals: pa.Table) -> pa.Table:
        chunk_bags = build_chunk_bags(batch)
        _, inverse = np.unique(
            ShingleBags.joined(chunk_bags).shingles, return_inverse=True
        )
        frequencies = unpack_integers(shard_totals.sort_by("shard")["totals"])[inverse]
        tables = []
        for bags in chunk_bags:
            tables.append(
                map_fn(batch[: bags.n_texts], bags, frequencies[: len(bags.shingles)])
            )
            batch = batch[bags.n_texts :]
            frequencies = frequencies[len(bags.shingles) :]
        return pa.concat_tables(tables)

    batches = texts.withColumn(
        "lot", F.pmod(F.xxhash64("id", "text"), F.lit(n_batches))
    ).groupBy("lot")
    partial_counts = batches.applyInArrow(
        count_shingles, "sender long, shard long, shingles binary, counts binary"
    )
    totals = partial_counts.groupBy("shard").applyInArrow(
        _sum_shard_counts, "asker long, shard long, totals binary"
    )
    return batches.cogroup(totals.groupBy("asker")).applyInArrow(map_batch, schema)


def pack_integers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress the integers between each pair of consecutive `offsets` into one binary value.

    Bytes are grouped by significance first, so both small counts and sorted hashes compress well.
    """
    codec = pa.Codec("zstd")
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    blobs = [
        (end - start).to_bytes(_LENGTH_BYTES)
        + codec.compress(value_bytes[start:end].T.tobytes(), asbytes=True)
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.array(blobs, pa.binary())


def unpack_integers(blobs: pa.Array) -> np.ndarray:
    """Decode the output of `pack_integers` into one flat array."""
    codec = pa.Codec("zstd")
    byte_planes = [np.empty((8, 0), np.uint8)]
    for blob in blobs.to_pylist():
        raw = codec.decompress(blob[_LENGTH_BYTES:], 8 * _read_length_prefix(blob))
        byte_planes.append(np.frombuffer(raw, np.uint8).reshape(8, -1))
    return np.frombuffer(np.hstack(byte_planes).T.tobytes(), "<u8")


def _read_length_prefix(cell: bytes) -> int:
    return int.from_bytes(cell[:_LENGTH_BYTES])


def _sum_shard_counts(reports: pa.Table) -> pa.Table:
    """Sum one shard's partial counts and return the `totals` for each batch's shingles."""
    _, inverse = np.unique(unpack_integers(reports["shingles"]), return_inverse=True)
    totals = np.bincount(inverse, unpack_integers(reports["counts"]))[inverse]
    offsets = np.cumsum([0, *map(_read_length_prefix, reports["counts"].to_pylist())])
    return pa.table(
        {
            "asker": reports["sender"],
            "shard": reports["shard"],
            "totals": pack_integers(totals, offsets),
        }
    )
