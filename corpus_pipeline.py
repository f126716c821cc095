"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
corpus tables. All stages except the last preserve the input schema. See each stage's operator in
`rooftree.llm` for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.llm import policy
from rooftree.llm.decontamination import drop_contaminated
from rooftree.llm.inputs import read_documents, read_table
from rooftree.llm.minhash import drop_near_duplicates
from rooftree.llm.mixing import mix_sources
from rooftree.llm.quality import filter_by_quality, train_quality_model
from rooftree.llm.sharding import assign_shards
from rooftree.workspace import materialize_as_table, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on `labels` and keep documents unlikely to be junk or toxic."""
    model = train_quality_model(
        docs, policy.labels_to_ratings(read_table(spark, sf_dir, "labels"))
    )
    return filter_by_quality(docs, model, policy.CLEAN, policy.MIN_CLEAN_PROBABILITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with an item in `benchmark`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens, matching the target weights as closely as one epoch allows."""
    packed = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("document")
    )
    levels = policy.mix_levels()
    identity = policy.identity_columns()
    sampled = mix_sources(packed, policy.SINGLE_PASS_MIX, levels, identity=identity)
    return sampled.select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `shard` and a position (`slot`) within that shard."""
    return assign_shards(docs, policy.N_SHARDS, identity=policy.identity_columns())


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    never triggers recomputation of an earlier stage. Only the final table is retained.
    """
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark, "corpus-stages") as checkpoint:
        for stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize_as_table(final_stage(spark, docs, sf_dir), "corpus")
