"""Save and load language and quality models for reuse across corpora.

A model is stored as one Parquet row with a column per field: arrays in NumPy format, other values as
JSON. Nothing is pickled, so loading a model cannot execute code.
"""

from __future__ import annotations

import io
import json
from dataclasses import fields
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from rooftree.llm.language import LanguageModel
from rooftree.llm.quality import QualityModel

Model = TypeVar("Model", LanguageModel, QualityModel)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write `model` to a new directory on any file system that Spark can access."""
    row = {name: [_serialize(value)] for name, value in vars(model).items()}
    spark.createDataFrame(pa.table(row)).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by `save_model`. Raises `ValueError` if the columns do not match."""
    df = spark.read.parquet(path)
    if df.columns != [field.name for field in fields(model_class)]:
        raise ValueError(f"{path} holds no {model_class.__name__}")
    return model_class(*map(_unpacked, df.first()))


def _serialize(value: object) -> bytes | str:
    if not isinstance(value, np.ndarray):
        return json.dumps(value)
    buffer = io.BytesIO()
    np.savez_compressed(buffer, value=value)
    return buffer.getvalue()


def _unpacked(cell: bytes | str) -> object:
    if not isinstance(cell, str):
        return np.load(io.BytesIO(cell), allow_pickle=False)["value"]
    value = json.loads(cell)
    return tuple(value) if isinstance(value, list) else value
