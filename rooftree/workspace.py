"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from rooftree.sources import folders

Materializer = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder,
    which goes away with the process.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="rooftree-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        checkpoint_dir = temp_dir.name
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/rooftree/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df` as a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize `df` as a new Parquet table under the checkpoint directory."""
    return _stored(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as Parquet tables, which are deleted on exit.

    A checkpoint inherits the size estimate of its source plan, and in iterative self-joins these
    estimates multiply until planning stalls. A written table reports its actual size and supports
    column pruning. Results needed after the block must be passed to `materialize` inside it.
    """
    scratch_dir = new_scratch_path(spark, label)
    table_ids = count()
    try:
        yield lambda df: _stored(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        folders.remove(spark, scratch_dir)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
