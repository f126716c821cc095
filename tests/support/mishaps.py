"""Helpers for injecting mid-run failures and worker loss, and for inspecting output on disk."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession


@contextmanager
def stopping_at(owner: object, step: str, *, once_done: bool = False) -> Iterator[None]:
    """Inject a failure before `owner.step` (after, if `once_done`) and assert the block raises."""
    original = getattr(owner, step)

    def inject_failure(*args, **kwargs):
        if once_done:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, step, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def losing_workers(spark: SparkSession, pause: float = 0.25) -> Iterator[None]:
    """Repeatedly simulate the loss of the Spark worker and all of its shuffle output.

    The interval grows so that a stage of any duration can eventually finish between failures.
    """
    sc = spark.sparkContext._jsc.sc()
    stop_event = Event()
    host = sc.env().blockManager().blockManagerId().host()

    def simulate_worker_loss(pause: float) -> None:
        while not stop_event.wait(pause):
            sc.dagScheduler().workerRemoved("worker", host, "lost by the test")
            pause *= 1.1

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_worker_loss, pause)
        try:
            yield
        finally:
            stop_event.set()
            future.result()


def list_data_files(table) -> set[Path]:
    return set(Path(table.path).rglob("part-*"))


def list_partitions(table) -> set[str]:
    return {partition_dir.name for partition_dir in Path(table.path).glob("*=*")}
