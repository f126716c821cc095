"""Approximate percentiles and distinct counts using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.reports.dashboard import append_null_row
from rooftree.schemas import BINARY, DATE, LONG, TEXT, build_schema
from rooftree.sources.lake import Lake
from rooftree.sources.tables import ParquetTable

PERCENTILES = (10, 50, 90, 99)

# A KLL sketch of this size has a normalised rank error of about 0.15% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 2000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

_PROPERTY_SKETCHES_SCHEMA = build_schema(
    borough=TEXT, n_rows=LONG, ids=BINARY, month=DATE
)


def estimate_price_percentiles(features: DataFrame) -> DataFrame:
    """Estimate price percentiles per borough and overall using KLL sketches.

    Each estimate is an observed price with a rank error well below 1%.
    """
    level = F.when(F.grouping("borough") == 1, "all").otherwise("borough")
    n_listings = F.kll_sketch_get_n_bigint("prices")

    def get_percentile(percentile: int) -> Column:
        price = F.kll_sketch_get_quantile_bigint("prices", F.lit(percentile / 100))
        return F.when(n_listings > 0, price).alias(f"p{percentile}")

    return (
        append_null_row(features)
        .groupBy("borough")
        .agg(F.kll_sketch_agg_bigint("price", _QUANTILE_SKETCH_SIZE).alias("prices"))
        .rollup("borough")
        .agg(
            level.alias("level"),
            F.kll_merge_agg_bigint("prices", _QUANTILE_SKETCH_SIZE).alias("prices"),
        )
        .select(
            "level",
            "borough",
            n_listings.alias("n_listings"),
            *map(get_percentile, PERCENTILES),
        )
        .where("n_listings > 0 OR level = 'all'")
    )


def store_property_sketches(lake: Lake, staged_listings: DataFrame) -> ParquetTable:
    """Store an HLL sketch of property IDs per borough and ingest month, and return the table.

    Only the month partitions in `staged_listings` are overwritten, so pass complete months.
    """
    table = lake.table("marts/property_sketches", _PROPERTY_SKETCHES_SCHEMA, "month")
    table.replace_partitions(
        staged_listings.where(F.col("borough").isNotNull())
        .groupBy("borough", F.trunc("ingest_date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("id", _DISTINCT_SKETCH_BITS).alias("ids"),
        )
    )
    return table


def estimate_properties_by_month_range(sketches: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct properties by borough and month range.

    A property can appear in several months, so monthly distinct counts are not additive. The
    monthly sketches are merged instead.
    """
    borough_window = Window.partitionBy("borough").orderBy("month")
    month_range_window = Window.partitionBy("borough", "from_month").orderBy("month")
    return (
        sketches.withColumn("starts", F.collect_list("month").over(borough_window))
        .withColumn("from_month", F.explode("starts"))
        .select(
            "borough",
            "from_month",
            F.col("month").alias("to_month"),
            F.sum("n_rows").over(month_range_window).alias("n_rows"),
            F.hll_union_agg("ids").over(month_range_window).alias("ids"),
        )
        .withColumn("approx_properties", F.hll_sketch_estimate("ids"))
        .drop("ids")
    )
