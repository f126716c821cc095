"""End-to-end CLI tests, from crawl ingestion to dashboard output."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rooftree.cli import main
from rooftree.schemas import LISTING
from tests.support import builders as make
from tests.support.awkward import write_tables
from tests.support.compare import assert_same_rows
from tests.support.mishaps import list_data_files

LOOKUP_LINES = ["Code,Live,District,Zone,Area,Out", "E1 6AN,Yes,Avermoor,1,E,E1"]


@pytest.fixture
def tables(tmp_path):
    tables_dir = write_tables(
        tmp_path,
        raw_listings=[make.listing(1)],
        scraped_rows=[make.scraped_row(1), make.scraped_row(2, attempt=2, price="POA")],
        search_requests=[make.search_request(1)],
        search_pages=[make.search_page(1, make.search_html(range(5)))],
        listing_pages=[make.listing_page(page_id) for page_id in range(6)],
        postcode_csv=[
            {"line_no": n, "csv_line": line} for n, line in enumerate(LOOKUP_LINES)
        ],
    )
    return ["--tables", str(tables_dir)]


@pytest.fixture
def on_lake(lake):
    return lambda *args: main([*args, "--lake", lake.root, "--database", lake.database])


def test_ingest_build_cycle_and_dashboard(on_lake, lake, tables, tmp_path):
    assert on_lake("ingest", *tables) == on_lake("build") == 0
    assert lake.features.read().count() == lake.stations.read().count() == 5
    assert on_lake("cycle", *tables) == 0

    assert len(list_data_files(lake.stations)) > 1 and on_lake("compact") == 0
    for name in ("features", "stations"):
        assert len(list_data_files(getattr(lake, name))) == 1
        assert lake.spark.table(f"{lake.database}.price_to_{name}").count() == 6

    out = tmp_path / "page"
    on_lake(
        "dashboard",
        "stations",
        "--from",
        "2024-03-10",
        "--borough=Avermoor",
        f"--out={out}",
    )
    assert_same_rows(pq.read_table(out), [("C", 6, 450_000.0, 225_000.0, 0.5, 1.5)])


def test_import_then_follow_crawl_and_follow_files(on_lake, lake, tables, tmp_path):
    archive_dir = tmp_path / "archive"
    lookup_csv = tmp_path / "postcodes.csv"
    archive_dir.mkdir()
    pq.write_table(
        make.make_arrow_table(LISTING, [make.listing(1)]),
        archive_dir / "2024-03-01.parquet",
    )
    lookup_csv.write_text("\n".join(LOOKUP_LINES))

    on_lake("import", str(archive_dir), "--lookup-csv", str(lookup_csv))
    on_lake("follow-crawl", "pages", *tables)
    on_lake("follow-files", "features")
    assert lake.features.read().count() == 7


@pytest.mark.parametrize("model", ["asking_price", "price_cut_risk"])
def test_saved_model_scores_listings_after_cutoff(on_lake, lake, tmp_path, model):
    holdout_row = make.listing(
        9, listing_date="2024-06-01", ingest_date=date(2024, 6, 1)
    )
    lake.listings.overwrite(
        make.listings(make.listing(1), make.listing(2), holdout_row)
    )
    lake.lookup.overwrite(make.lookup())
    on_lake("train", model, "--before", "2024-04-01")
    on_lake("score", model, "--after", "2024-05-31", "--out", str(tmp_path / "scores"))
    assert pq.read_table(tmp_path / "scores")["id"].to_pylist() == [9]


def test_job_runs_on_lake_with_date_override(lake, tmp_path):
    lake.listings.overwrite(
        make.listings(make.listing(1, ingest_date=date(2025, 1, 1)))
    )
    lake.lookup.overwrite(make.lookup())
    options = ["--tables", lake.root, "--day", "stored_through", "2025-01-01"]
    main(["run", "strict_append_audit", *options, "--out", str(tmp_path / "audit")])
    assert sorted(pq.read_table(tmp_path / "audit")["n_target"].to_pylist()) == [
        0,
        1,
        1,
    ]


def test_land_exits_nonzero_on_failed_batch_but_writes_valid_batch(
    on_lake, lake, tables
):
    assert on_lake("land", *tables) == 1
    assert_same_rows(lake.listings.read().select("id"), [(1,)])


def test_build_fails_without_lookup(on_lake):
    with pytest.raises(SystemExit, match="no lookup"):
        on_lake("build", "--full-refresh")
