"""Market segments: clusters of properties by price, size, bedrooms and distance from a station."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.plans.staging import get_latest_landed
from rooftree.schemas import DOUBLE, INT, LONG, build_schema
from rooftree.sources.lake import Lake
from rooftree.sources.tables import ParquetTable
from rooftree.workspace import materialize

_FEATURE_COLUMNS = ("log_price", "log_size", "bedrooms", "station_miles")
_CENTROIDS_SCHEMA = build_schema(
    segment_no=INT,
    n_properties=LONG,
    price=DOUBLE,
    size_sqm=DOUBLE,
    bedrooms=DOUBLE,
    station_miles=DOUBLE,
)

_POINTS_PER_TASK = 1_000_000
_MIN_TASKS = 8


def get_centroids_table(lake: Lake) -> ParquetTable:
    """Each segment's size and centre, in pounds, square metres, rooms and miles."""
    return lake.table("models/market_segments/centres", _CENTROIDS_SCHEMA)


def segment_market(lake: Lake, listings: DataFrame, n_segments: int = 8) -> DataFrame:
    """Give each property that states all four measures a `segment_no`, and store the centres.

    Segments are found by k-means and numbered from the cheapest.
    """
    miles = "distance_from_nearest_station_miles"
    points = materialize(
        get_latest_landed(listings, "price", "size_sqm", "bedrooms", miles)
        .select("id", F.log("price"), F.log("size_sqm"), "bedrooms", miles)
        .toDF("id", *_FEATURE_COLUMNS)
        .dropna()
    )
    segmented = _assign_clusters(points, n_segments)
    get_centroids_table(lake).overwrite(
        segmented.groupBy("segment_no").agg(
            F.count("*").alias("n_properties"),
            F.exp(F.avg("log_price")).alias("price"),
            F.exp(F.avg("log_size")).alias("size_sqm"),
            F.avg("bedrooms").alias("bedrooms"),
            F.avg("station_miles").alias("station_miles"),
        )
    )
    return segmented.select("id", "segment_no")


def _assign_clusters(points: DataFrame, n_segments: int) -> DataFrame:
    spreads = (
        F.struct(F.avg(axis), F.stddev_pop(axis)).alias(axis)
        for axis in _FEATURE_COLUMNS
    )
    summary = points.agg(F.count("*").alias("n_points"), *spreads).first()
    if summary.n_points == 0:
        return points.withColumn("segment_no", F.lit(0))
    scaled = F.array(
        *(_standardise(F.col(axis), *summary[axis]) for axis in _FEATURE_COLUMNS)
    )

    # The seeds are drawn partition by partition. Fixing the layout by the data alone makes the
    # segments independent of the cluster and of the order of the input.
    tasks = max(math.ceil(summary.n_points / _POINTS_PER_TASK), _MIN_TASKS)
    laid_out = points.repartition(tasks, "id").sortWithinPartitions("id")
    vectors = materialize(laid_out.withColumn("features", array_to_vector(scaled)))

    model = KMeans(k=n_segments, seed=1, maxIter=100, tol=0.01).fit(vectors)
    centres = [tuple(centre) for centre in model.clusterCenters()]
    numbers = [sorted(centres).index(centre) for centre in centres]
    return model.transform(vectors).withColumn(
        "segment_no", F.lit(numbers)[F.col("prediction")]
    )


def _standardise(value: Column, mean: float, deviation: float) -> Column:
    return (value - mean) / deviation if deviation > 0 else F.lit(0.0)
