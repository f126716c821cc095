"""Tests for jobs with approximate results: sketch error bounds and model output invariants."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from rooftree.quality.feed import find_frequent_keys

JUNE = date(2024, 6, 1)


def parametrize_job(name):
    return pytest.mark.parametrize("job", [name])


def is_recent_or_undated(row):
    return row["date_listed"] is None or row["date_listed"] >= JUNE


def count_by_columns(rows, *columns):
    return Counter(tuple(row[name] for name in columns) for row in rows)


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).select(
        F.lit("E1").alias("outcode"),
        F.col("id").cast("string").alias("incode"),
        F.lit(None).cast("string").alias("nearest_station"),
        F.expr(
            "if(id % 100 = 7, 'Oak', if(id % 201 = 0, 'Ash', string(id))) AS estate_agent"
        ),
    )
    (result,) = find_frequent_keys(df).collect()
    assert (result.dimension, result.key_value) == ("estate_agent", "Oak")
    assert result.approx_rows == pytest.approx(2000, abs=200)
