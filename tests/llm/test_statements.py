"""Test corpus jobs that can be expressed in SQL against their reference queries."""

from __future__ import annotations

import duckdb
import pytest

from rooftree.llm import jobs
from rooftree.statements import build_statement
from tests.llm.support import get_sample_dir
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("job", [jobs.benchmark_overlap, jobs.embedding_duplicates])
def test_job_matches_reference_sql(spark, job):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(f"{get_sample_dir()}/{table}.parquet").create_view(
            table
        )
    expected = connection.sql(build_statement(job.__name__)).to_arrow_table()
    actual = job(spark, get_sample_dir()).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
