"""Helpers for adding columns to a caller's DataFrame without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already in `df` (case-insensitive)."""
    existing = {column.lower() for column in df.columns}
    while name.lower() in existing:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate `struct_col` once and add its fields, replacing columns of the same name."""
    name = unique_column_name(df, "_result")
    return _flatten_struct(df.withColumn(name, struct_col), name)


def with_lookup(df: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left join `lookup` on its `key` column, replacing columns of the same name.

    Unmatched rows get nulls. Nulls inside a struct or array join key compare as equal.
    """
    name = unique_column_name(df, "_found")
    packed = lookup.select(F.struct("*").alias(name))
    joined = df.join(packed, key == F.col(name)["key"], "left")
    return _flatten_struct(joined.withColumn(name, F.col(name).dropFields("key")), name)


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    fields = df.schema[name].dataType.names
    return df.drop(*fields).select("*", f"{name}.*").drop(name)
