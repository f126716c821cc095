"""Tests for the data lake tables and the shared checkpoint directory."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from rooftree.concurrency import run_concurrently
from rooftree.operators.graph import connected_components
from rooftree.schemas import DATE, LONG, TEXT, build_schema
from rooftree.sources import folders
from rooftree.sources.compaction import CompactableTable
from rooftree.sources.loads import LoadTable
from rooftree.sources.tables import ParquetTable, NullPreservingCsvTable
from rooftree.sources.updates import append_new_rows, merge_into
from rooftree.workspace import materialize, get_checkpoint_dir
from tests.support.builders import df_from_tuples
from tests.support.compare import assert_same_rows
from tests.support.mishaps import list_data_files, stopping_at

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)
SCHEMA = build_schema(id=LONG, day=DATE)


def rows(*values):
    return df_from_tuples(SCHEMA.toDDL(), values)


def test_missing_table_reads_as_empty(lake):
    table = lake.table("days", SCHEMA, "day")
    assert not table.exists()
    assert (table.read().dtypes, table.read().count()) == (rows().dtypes, 0)


def test_replace_days_overwrites_or_clears_only_requested_partitions(lake):
    table = lake.table("days", SCHEMA, "day")
    table.overwrite(rows((1, MONDAY), (2, TUESDAY), (3, FRIDAY), (4, None)))
    table.replace_days(rows((5, MONDAY), (6, FRIDAY)), {MONDAY, TUESDAY, None})
    assert_same_rows(table.read(), [(5, MONDAY), (3, FRIDAY)])


def test_merge_rewrites_only_changed_partitions(lake):
    table = lake.table("days", SCHEMA, "day")
    table.overwrite(rows((1, MONDAY), (2, TUESDAY), (3, None)))
    unchanged_files = {
        file for file in list_data_files(table) if str(MONDAY) in str(file)
    }
    source_df = rows((1, MONDAY), (2, FRIDAY), (4, FRIDAY))

    changes_df = merge_into(table, source_df, "id")
    assert_same_rows(
        changes_df.select("id", "action"), [(2, "update"), (3, "delete"), (4, "insert")]
    )
    assert_same_rows(table.read(), source_df)
    assert unchanged_files < list_data_files(table)
    assert merge_into(table, source_df, "id").isEmpty()


def test_append_does_not_commit_temporary_files_from_killed_run(lake):
    table = lake.table("days", SCHEMA, "day")
    stale_task_dir = f"{table.path}/_temporary/0/task_202401010000_0001_m_000000"
    rows((1, MONDAY)).write.partitionBy("day").parquet(stale_task_dir)
    append_new_rows(table, rows((1, MONDAY), (2, TUESDAY)), ["id"])
    assert_same_rows(table.read(), [(1, MONDAY), (2, TUESDAY)])


def test_failed_load_adds_no_rows(spark, lake):
    table = LoadTable(spark, lake.path("loads"), SCHEMA, ("day",))
    first_load = table.append(rows((1, MONDAY), (2, None)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(
            rows((3, MONDAY), (0, FRIDAY)).withColumn("id", F.expr("9 div id"))
        )
    table.append(rows((4, MONDAY)))
    assert_same_rows(table.read(), [(1, MONDAY), (2, None), (4, MONDAY)])
    assert_same_rows(table.read_load(first_load), [(1, MONDAY), (2, None)])


def test_written_but_uncommitted_load_is_not_visible(spark, lake):
    table = LoadTable(spark, lake.path("loads"), SCHEMA, ("day",))
    with stopping_at(ParquetTable, "append", once_done=True):
        table.append(rows((1, MONDAY)))
    append_new_rows(table, rows((1, MONDAY), (1, MONDAY)), ["id"])
    assert_same_rows(table.read(), [(1, MONDAY)] * 2)


@pytest.mark.parametrize("stop", [None, "overwrite", "replace_partitions"])
def test_compaction_preserves_rows_and_skips_compact_partitions(spark, lake, stop):
    table = LoadTable(spark, lake.path("loads"), SCHEMA, ("day",))
    batches = [(1, MONDAY), (1, MONDAY), (2, None), (3, FRIDAY)], [
        (4, MONDAY),
        (5, None),
    ]
    _, second_load = (table.append(rows(*batch)) for batch in batches)
    unchanged_files = {
        file for file in list_data_files(table) if str(FRIDAY) in str(file)
    }
    if stop:
        with stopping_at(ParquetTable, stop, once_done=True):
            table.compact()
        assert_same_rows(table.read(), batches[0] + batches[1])
    table.compact()

    assert_same_rows(table.read(), batches[0] + batches[1])
    assert_same_rows(table.read_load(second_load), batches[1])
    assert len(list(Path(table.path).glob("day=*/part-*"))) == 3
    assert unchanged_files < list_data_files(table) and table.compact() == set()


def test_partition_emptied_by_interrupted_compaction_is_readable_and_restored(
    spark, lake
):
    table = LoadTable(spark, lake.path("loads"), SCHEMA, ("day",))
    for id in (1, 2):
        table.append(rows((id, MONDAY)))
    with stopping_at(ParquetTable, "replace_partitions"):
        table.compact()
    table.files.replace_days(table.with_loads().limit(0), {MONDAY})
    assert table.files.read().count() == 0 and table.read_days({MONDAY}).count() == 2
    table.append(rows((3, MONDAY)))
    assert table.files.read().count() == table.read().count() == 3


def test_interrupted_compaction_does_not_revert_later_merge(spark, lake):
    table = CompactableTable(spark, lake.path("merged"), SCHEMA, ("day",))
    for id in (1, 3):
        table.append(rows((id, MONDAY), (id + 1, TUESDAY)))
    with stopping_at(ParquetTable, "replace_partitions"):
        table.compact()
    # Simulate a crash during Spark's commit that leaves one partition directory missing.
    folders.remove(spark, f"{table.path}/day={MONDAY}")
    assert table.read().count() == 4

    source_rows = [(2, TUESDAY), (5, FRIDAY)]
    merge_into(table, rows(*source_rows), "id")
    assert table.compact() == set()
    assert_same_rows(table.read(), source_rows)


def test_read_days_lists_only_requested_partitions(lake):
    table = lake.table("days", SCHEMA, "day")
    table.overwrite(rows((1, MONDAY), (2, TUESDAY), (3, None)))
    result_df = table.read_days({MONDAY, FRIDAY, None})
    assert_same_rows(result_df, [(1, MONDAY), (3, None)])
    assert len(result_df.inputFiles()) == 2


def test_iteration_tables_are_deleted_after_result_is_materialized(spark):
    edges_df = spark.range(40).selectExpr("id AS source", "id + 1 AS target")
    assert connected_components(edges_df).where("component = 0").count() == 41
    assert not list(Path(get_checkpoint_dir(spark)).glob("rooftree/components-*"))


def test_failed_or_interrupted_overwrite_preserves_previous_version(spark, lake):
    table = lake.table("swapped", SCHEMA)
    table.overwrite(rows((1, MONDAY)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(
            spark.range(9).selectExpr("9 div id AS id", "current_date AS day")
        )
    with stopping_at(folders, "create_marker"):
        table.overwrite(rows((99, MONDAY)))
    for _ in range(2):
        table.overwrite(table.read().withColumn("id", F.col("id") + 1))
    assert_same_rows(table.read(), [(3, MONDAY)])


def test_csv_round_trip_preserves_text(spark, lake):
    texts = [
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "#",
        "é😀",
        None,
    ]
    texts += ["", "null", "\r", '""']
    table = NullPreservingCsvTable(
        spark, lake.path("texts"), build_schema(text=TEXT, id=LONG)
    )
    expected = [(text, id) for id, text in enumerate(texts)]
    table.overwrite(df_from_tuples("text string, id long", expected))
    assert_same_rows(table.read(), expected)


def test_materialize_writes_to_configured_checkpoint_dir(spark, lake):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert lake.root.startswith(checkpoint_dir)


def test_missing_checkpoint_dir_raises_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_steps_run_concurrently_and_all_finish_despite_a_failure(spark):
    barrier = Barrier(2, timeout=30)
    last_step = Mock()
    assert sorted(
        run_concurrently(spark, lambda: barrier.wait(), lambda: barrier.wait())
    ) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: last_step())
    last_step.assert_called_once()
