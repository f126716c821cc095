"""Test that Bloom filter joins match regular joins regardless of filter saturation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rooftree.llm import sieve
from tests.llm.support import make_df, add_conflicting_columns
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("n_words", [1, 2**21])
def test_bloom_semi_and_anti_joins_are_exact(spark, monkeypatch, as_if_large, n_words):
    monkeypatch.setattr(sieve, "_WORDS", n_words)
    df = add_conflicting_columns(
        make_df(spark, [(n, "text") for n in (*range(900), 3, None)]), "bits"
    )
    keys = spark.range(0, 2000, 3)
    is_match = F.col("doc_id") % 3 == 0
    assert_same_rows(
        sieve.bloom_semi_join(df, F.col("doc_id"), keys), df.where(is_match)
    )
    unmatched_df = df.where(~is_match.eqNullSafe(True))
    assert_same_rows(sieve.bloom_anti_join(df, F.col("doc_id"), keys), unmatched_df)
