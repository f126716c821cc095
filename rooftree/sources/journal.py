"""An append-only log of job commits, stored as numbered JSON files in one directory."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rooftree.sources import folders


@dataclass(frozen=True)
class CommitLog:
    """A log of immutable, atomically written entries numbered from 1. Assumes a single writer."""

    spark: SparkSession
    path: str

    def last_number(self) -> int:
        return folders.get_max_numeric_name(self.spark, self.path)

    def entry(self, sequence_number: int) -> dict:
        return json.loads(
            folders.read_text(self.spark, f"{self.path}/{sequence_number}")
        )

    def add(self, entry: dict) -> None:
        folders.write_text_atomically(
            self.spark, f"{self.path}/{self.last_number() + 1}", json.dumps(entry)
        )
