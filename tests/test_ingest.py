"""Tests for the data that ingestion writes and preserves. Invalid inputs are synthetic."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rooftree import schemas
from rooftree.ingest import batches
from rooftree.ingest.archive import copy_daily_files, read_daily_files
from tests.support import builders as make
from tests.support.builders import DAY
from tests.support.compare import assert_same_rows
from tests.support.mishaps import list_data_files

NEXT_DAY = DAY + timedelta(days=1)


def make_scraped_df(*rows):
    return make.make_df(schemas.SCRAPED_ROWS, rows)


def test_invalid_row_fails_entire_batch(lake):
    failed_batch = [
        make.scraped_row(1, description='Say "hi",\n bye '),
        make.scraped_row(2, price="POA"),
    ]
    valid_row = make.scraped_row(3, attempt=2, size_sqm="nan", bedrooms=" 20e-1 ")
    result = batches.validate_and_store_batches(
        lake, make_scraped_df(*failed_batch, valid_row)
    )

    assert_same_rows(lake.failed_batches.read(), make_scraped_df(*failed_batch))
    assert {file.suffix for file in list_data_files(lake.failed_batches)} == {".csv"}
    succeeded_df = lake.succeeded_batches.read().select("id", "size_sqm", "bedrooms")
    assert_same_rows(succeeded_df, [(3, None, 2.0)])
    with pytest.raises(ExceptionGroup) as exc_info:
        result.raise_for_failures()
    assert [(e.run_date, e.attempt, e.n_bad) for e in exc_info.value.exceptions] == [
        (DAY, 1, 1)
    ]


def test_only_successful_rerun_overwrites_its_partition(lake):
    lake.listings.overwrite(
        make.listings(make.listing(8), make.listing(9, ingest_date=NEXT_DAY))
    )
    scraped_df = make_scraped_df(
        make.scraped_row(1, DAY, attempt=1),
        make.scraped_row(2, DAY, attempt=2),
        make.scraped_row(3, DAY, attempt=3, id=None),
        make.scraped_row(4, NEXT_DAY, bedrooms=""),
    )
    for _ in range(2):
        assert len(batches.land_batches(lake, scraped_df).errors) == 2
    stored_df = lake.listings.read().select("id", "ingest_date", "source_attempt")
    assert_same_rows(stored_df, [(2, DAY, 2), (9, NEXT_DAY, None)])


def test_missing_partition_is_replayed_from_latest_failed_batch(lake):
    scraped_df = make_scraped_df(
        make.scraped_row(1, DAY, attempt=1, price="POA"),
        make.scraped_row(2, DAY, attempt=2, bedrooms="", size_sqm="1,204", address=""),
        make.scraped_row(3, DAY, attempt=2, id=None),
        make.scraped_row(4, DAY, attempt=2, bedrooms=None, address=None),
        make.scraped_row(5, NEXT_DAY, attempt=1),
        make.scraped_row(6, NEXT_DAY, attempt=2, bedrooms="2d"),
    )
    batches.land_batches(lake, scraped_df)
    initial_files = list_data_files(lake.failed_batches)
    for _ in range(2):
        recovered_df = batches.replay_failed_batches(lake).recovered
        actual_df = recovered_df.select("id", "address", "bedrooms", "n_nulled")
        assert_same_rows(actual_df, [(2, "", None, 2), (4, None, None, 0)])
    assert_same_rows(lake.listings.read().select("id"), [(2,), (4,), (5,)])
    assert_same_rows(
        lake.quarantined_rows.read().select("row_id", "bad_columns"), [(3, "id")]
    )
    assert list_data_files(lake.failed_batches) == initial_files


def test_quarantine_preserves_raw_rows_and_records_invalid_columns(lake):
    scraped_df = make_scraped_df(
        make.scraped_row(1), make.scraped_row(2, bedrooms="2d", price="1.5")
    )
    batches.quarantine_rows(lake, scraped_df)
    accepted_df = lake.accepted_rows.read().select(*schemas.LISTING.names)
    assert_same_rows(accepted_df, make.listings(make.listing(1)).drop("ingest_date"))
    rejected_df = scraped_df.where("row_id = 2").withColumn(
        "bad_columns", F.lit("price,bedrooms")
    )
    assert_same_rows(lake.quarantined_rows.read(), rejected_df)


def test_imports_archive_of_daily_files(lake, tmp_path):
    rows = [
        make.listing(1, size_sqm=None),
        make.listing(2, ingest_date=date(2023, 12, 31)),
    ]
    for row in rows:
        pdf = (
            pd.DataFrame([row]).drop(columns="ingest_date").astype({"size_sqm": float})
        )
        pdf = pdf.rename(columns={"listing_date": "date"}).rename(columns=str.title)
        pq.write_table(
            pa.table(pdf.to_dict("list")), tmp_path / f"{row['ingest_date']}.parquet"
        )
    (tmp_path / "notes.txt").write_text("not a daily file")
    copy_daily_files(lake, read_daily_files(lake.spark, str(tmp_path)))
    assert_same_rows(
        lake.listings.read().select(*schemas.RAW_LISTINGS.names), make.listings(*rows)
    )
