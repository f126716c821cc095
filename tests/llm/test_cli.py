"""Tests for the corpus jobs' command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from rooftree.llm.cli import main
from tests.llm.support import get_sample_dir, read_sample_rows


@pytest.mark.usefixtures("spark")
def test_job_writes_all_rows_and_fails_if_output_exists(tmp_path):
    command = [
        "document_shards",
        "--tables",
        get_sample_dir(),
        "--out",
        str(tmp_path / "shards"),
    ]
    main(command)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)
    written_ids = pq.read_table(tmp_path / "shards")["doc_id"].to_pylist()
    assert sorted(written_ids) == sorted(
        doc["doc_id"] for doc in read_sample_rows("documents")
    )


def test_help_lists_jobs_and_excludes_imported_names(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "text_duplicates" in help_text and "text_classes" not in help_text
