"""Test sharding: jump consistent hash, minimal reassignment, contiguous slots and round trips."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from rooftree.llm import jobs
from rooftree.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)
from tests.llm.support import (
    make_df,
    kept_clashes,
    get_sample_dir,
    read_sample_rows,
    add_conflicting_columns,
)


def reference_shard_id(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def has_contiguous_slots(rows) -> bool:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("n_shards", [1, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(n_shards):
    keys = [*range(-50, 500), 2**63 - 1, -(2**63)]
    assert jump_hash(np.array(keys), n_shards).tolist() == [
        reference_shard_id(key, n_shards) for key in keys
    ]


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    reassigned = find_reassigned_rows(spark.range(50_000), 8, 10, key="id").collect()
    assert {row.shard for row in reassigned} == {8, 9}
    assert len(reassigned) == pytest.approx(10_000, rel=0.03)


def test_hot_key_maps_to_one_shard_and_slots_are_partition_independent(
    spark, as_if_large
):
    docs = make_df(spark, [(n, "hot" if n % 3 else f"host{n}") for n in range(3000)])
    first, second = (
        sorted(assign_shards(docs.repartition(n_partitions), 4, key="text").collect())
        for n_partitions in (1, 7)
    )
    assert first == second and has_contiguous_slots(first)
    assert len({row.shard for row in first if row.text == "hot"}) == 1


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    docs = make_df(spark, [(n, f"text {n}") for n in range(200)])
    write_shards(assign_shards(docs, 3), str(tmp_path / "shards"), rows_per_file=25)
    actual = []
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part=*/*.parquet"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        actual += [(row["doc_id"], row["text"]) for row in rows]
    assert sorted(actual) == [tuple(row) for row in docs.collect()]


def test_handles_edge_case_rows(spark):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (-5, "x" * 2_000_000)]
    sharded = assign_shards(
        add_conflicting_columns(make_df(spark, rows), "shard", "slot", "count"), 8
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)
    assert has_contiguous_slots(sharded) and all(map(kept_clashes, sharded))
    assert assign_shards(make_df(spark, []), 8).count() == 0
    with pytest.raises(ValueError, match="positive"):
        assign_shards(make_df(spark, []), 0)


def test_job_returns_shard_metadata_for_every_document(spark):
    rows = sorted(jobs.document_shards(spark, get_sample_dir()).collect())
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_sample_rows("documents")
    }
    assert has_contiguous_slots(rows)
    assert [(*row[:5], row.grown_shard) for row in rows] == [
        (
            key,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            reference_shard_id(key, 8),
            reference_shard_id(key, 9),
        )
        for key, text in sorted(texts.items())
    ]
