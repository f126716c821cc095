"""Synthetic corpora and helpers for the corpus operator tests."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

TEXT_SCHEMA = "doc_id long, text string"

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "node",
    "plan",
    "row",
    "rules",
    "start",
    "stretch",
    "_found",
    "a.b",
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = TEXT_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns set to "mine" whose names collide with temporary columns and `output_columns`."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def kept_clashes(row) -> bool:
    return all(row[name] == "mine" for name in CONFLICTING_COLUMNS)


def get_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def read_sample_rows(table: str) -> list[dict]:
    return pq.read_table(f"{get_sample_dir()}/{table}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search(r"EvalPython|InArrow|InPandas", get_physical_plan(df)))


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1) + "z"
    return " ".join(words)


def label_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
