"""Tests for properties of the jobs' Spark query plans that affect performance at scale."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from rooftree.operators.joins import clear_partitioning
from rooftree.operators.ordered import add_running_total
from rooftree.plans.build import build_lake
from rooftree.plans.features import build_feature_rows
from rooftree.plans.staging import get_latest_matched, build_staged_listings
from rooftree.reports.dashboard import DashboardFilter, daily_prices, build_overview
from rooftree.reports.jobs import dashboard_filtered_prices
from rooftree.schemas import DATE, LONG, build_schema
from rooftree.sources.keyed import MergeOnReadTable
from tests.support.builders import DAY, listing, listings, lookup
from tests.support.mishaps import list_data_files


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lopsided(spark, settings):
    """Return a DataFrame with half its rows on one key; lower AQE thresholds to detect the skew."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_key = F.expr("if(id % 2 = 0, 0, id % 999)")
    return spark.range(0, 200_000, 1, 8).select(
        F.xxhash64("id").alias("id"), skewed_key.alias("key")
    )


def test_join_with_aggregate_splits_skewed_partition(lopsided):
    joined_df = lopsided.join(
        clear_partitioning(lopsided.groupBy("key").count()), "key"
    )
    joined_df = joined_df.agg(F.max("id"), F.max("count"))
    assert joined_df.collect()[0][1] > 100_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_running_total_distributes_hot_key_across_tasks(lopsided):
    totals_df = add_running_total(
        lopsided.withColumn("one", F.lit(1)), ["key"], ["id"], "one"
    )
    hot_key_pdf = (
        totals_df.withColumn("task", F.spark_partition_id()).where("key = 0").toPandas()
    )
    assert sorted(hot_key_pdf.total_before) == list(range(len(hot_key_pdf)))
    assert hot_key_pdf.task.value_counts().max() < len(hot_key_pdf) / 2


@pytest.mark.usefixtures("as_if_large")
def test_merge_on_read_table_avoids_shuffle_and_rebuckets_on_compaction(
    spark, lake, settings
):
    def make_table(lake):
        options = {"key": "id", "combine": lambda df: df.distinct(), "max_updates": 1}
        return MergeOnReadTable(
            spark, lake.path("ids"), build_schema(id=LONG), lake=lake, **options
        )

    table = make_table(lake)
    table.append(spark.range(100))
    initial_files = list_data_files(table)
    assert len(initial_files) == 8

    settings({"spark.sql.shuffle.partitions": "3"})
    table = make_table(replace(lake, database=f"{lake.database}_anew"))
    table.append(spark.range(99, 101))
    assert initial_files < list_data_files(table)
    assert (
        "Exchange" not in get_physical_plan(table.read())
        and table.read().count() == 101
    )
    for end in (150, 160, 170):
        table.append(spark.range(50, end))
    assert (len(table.read().inputFiles()), table.read().count()) == (3, 170)


def test_skewed_date_partition_is_written_by_multiple_tasks(lake, lopsided):
    table = lake.table("days", build_schema(id=LONG, day=DATE), "day")
    table.overwrite(lopsided.withColumn("day", F.lit(DAY)))
    assert len(list_data_files(table)) >= 4
