"""Readers for corpus tables, each stored as a Parquet file or directory under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooftree.session import configure
from rooftree.sources import folders
from rooftree.sources.inputs import input_path

# A Parquet file of up to this size is usually one row group, which a single task would read.
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `documents`, `embeddings`, `pages`, `benchmark` or `labels`, with all its columns."""
    return configure(spark).read.parquet(input_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if the input is a single small file."""
    docs = read_table(spark, data_dir, "documents")
    path = input_path(data_dir, "documents")
    if (
        folders.is_file(spark, path)
        and folders.get_size_bytes(spark, path) <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs
